"""Page text, URL filtering, vector search and shards on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from tablekiln.llm import jobs, pages, sharding, urls, vectors

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy the best of the best now.</div>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>Short.</p><p><b>It is   the first
paragraph of the text, and it is long enough to be decided by its words.<br><p>Tiny &eacute;</p><form>Your mail</form>
<section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_only_the_article_is_left():
    assert pages.main_text(PAGE).split("\n") == [
        "A & B", "Short.", "It is the first paragraph of the text, and it is long enough to be decided by its words.", "Tiny é"]
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("<article><p>Cut &am") == "Cut &am"
    assert pages.main_text("<article><p>Cut</artic") == "Cut"


def test_words_and_links_decide_inside_and_outside_articles():
    long = "It is the main text of the page, and it is long enough to be decided by its words alone."
    links = "<ul><li><a href='/a'>Ten of the best kettles</a></li><li><a href='/b'>More of this</a></li></ul>"
    teaser = "<article><h2><a href='/x'>Other news</a></h2><a href='/x'>Read on</a></article>"
    assert pages.main_text(f"<div><p>{long}</p></div>{links}{teaser}") == long
    assert pages.main_text(f"<article><h1><a href='/'>Title</a></h1><p>{long}</p>{links}</article><p>Short.</p>") == f"Title\n{long}"
    assert pages.main_text(f"<div><h1>Title</h1><p>{long}</p></div>{links}") == f"Title\n{long}"


def test_short_articles_keep_their_links_and_neighbours():
    links = "<ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"
    assert pages.main_text("<article><p>Short.</p><p><a href='/x'>All of it linked</a></p></article>") == "Short.\nAll of it linked"
    assert pages.main_text(f"<article><p>Short.</p>{links}</article>") == "Short."


def test_marked_paragraphs_and_comment_lists_are_left_out():
    page = """<article><p>One.<p class="ad">Buy now.<p>Two.</p><ul><li>A<li class="sponsored">B<li>C</ul>
        <ol class="commentlist"><li><p>First!</p></li></ol><p class="lead">Three.</p></article>"""
    assert pages.main_text(page).split("\n") == ["One.", "Two.", "A", "C", "Three."]


def _plain_verdict(host, path, rules, blocked):
    fits = [k for k in rules if (host == k.split("/")[0] or host.endswith("." + k.split("/")[0]))
            and path.startswith(k[k.index("/"):])]
    if fits:
        best = max(fits, key=len)
        return best, rules[best]
    return None, "block" if any(host == b or host.endswith("." + b) for b in blocked) else "allow"


def test_url_verdicts_equal_the_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "site.net", "bad-casino.org", "a.bad-casino.org", ""]
    tails = ["", "/", "/en", "/en/", "/en/x/y?q=/es/", "/es/1#/en/", "?x=/en/", "#top"]
    found = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "no scheme/en/", "", "http://b.net/es/://c.com/"]
    table = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    blocked = urls.hosts_with_terms(table, ["casino"])
    names = {r["host"] for r in blocked.collect()}
    assert names == {"bad-casino.org", "a.bad-casino.org"}
    rows = urls.judge(table, rules, blocked).collect()
    assert len(rows) == len(found)
    assert urls.judge(table, rules, blocked).where("verdict = 'block'").count() == sum(r["verdict"] == "block" for r in rows)
    for r in rows:
        url = found[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        path = rest[end:].split("?")[0].split("#")[0]
        assert (r["host"], r["path"]) == (rest[:end].lower(), path)
        assert (r["rule"], r["verdict"]) == _plain_verdict(r["host"], r["path"], rules, names)


def test_cascade_is_exact(spark):
    keys = spark.range(60_000).selectExpr("concat('k', id) as key", "id")
    listed = keys.where("id % 7 = 0")
    cascade = urls.build_cascade(listed, keys)
    hashes = keys.select("id", cascade.hash(keys["key"]).alias("h")).toPandas()
    assert len(cascade.filters) > 1
    assert (cascade.contains(hashes["h"].to_numpy()) == (hashes["id"] % 7 == 0)).all()


def test_first_filter_mistakes_no_more_keys_than_are_listed(spark):
    keys = spark.range(1_000_000).selectExpr("concat('k', id) as key")
    cascade = urls.build_cascade(keys.where("key in ('k5', 'k77', 'k234567')"), keys)
    assert sum(f.bits for f in cascade.filters) < 1000
    found = keys.select("key", cascade.hash(keys["key"]).alias("h")).toPandas()
    assert set(found.key[cascade.contains(found.h.to_numpy())]) == {"k5", "k77", "k234567"}


def test_keys_with_equal_hashes_get_another_hash(spark, monkeypatch):
    whole = urls.key_hash
    monkeypatch.setattr(urls, "key_hash", lambda key, seed=0: whole(key, seed) % 8 if seed == 0 else whole(key, seed))
    keys = spark.range(500).selectExpr("concat('k', id) as key", "id")
    cascade = urls.build_cascade(keys.where("id < 40"), keys)
    hashes = keys.select("id", cascade.hash(keys["key"]).alias("h")).toPandas()
    assert cascade.seed == 1 and (cascade.contains(hashes["h"].to_numpy()) == (hashes["id"] < 40)).all()


def _covering_entry(url, entries):
    """The longest entry that covers a URL, tried one by one."""
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    name = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(name):])[0]
    name = re.sub(":[0-9]*$", "", name.rsplit("@", 1)[-1]).lower()
    fits = []
    for entry in entries:
        entry = (entry or "").strip(" ")
        entry = entry[:-1] if entry.endswith("/") else entry
        own, slash, rest = entry.partition("/")
        own, below = own.lower(), slash + rest
        if own and (name == own or name.endswith("." + own)) \
                and (not below or path == below or path.startswith(below + "/")):
            fits.append(own + below)
    return min(fits, key=lambda e: (-len(e), e), default=None)


def test_block_list_equals_trying_every_entry(spark):
    entries = ["a.com", " A.com/b ", "a.com/b/", "x.a.com", "a.com/b/c", "a.com/B", "b.net/", "c.org//", "", None, "/", "/b",
               "a.com", "org/x", "or.g", "zz.com/b", "..d"]
    hosts = ["a.com", "A.COM", "x.a.com", "xa.com", "b.net", "c.org", "q.c.org", "me:pw@a.com:80", "a.com:", "", "a..d", "b..d"]
    tails = ["", "/", "/b", "/b/", "/b/c?x=/b", "/bc", "/B/c#d", "//", "//b", "/x", "?b", "/b\n/c"]
    found = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "a.com/b", "x://://a.com"]
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    listed = spark.createDataFrame([(e,) for e in entries], "entry string")
    rows = urls.blocked_by_list(pages, listed).collect()
    assert len(rows) == len(found)
    for r in rows:
        want = _covering_entry(found[r["page_id"]], entries)
        assert (r["blocked"], r["blocked_by"]) == (want is not None, want), found[r["page_id"]]
    assert urls.blocked_by_list(pages, listed.limit(0)).where("blocked").count() == 0
    assert urls.blocked_by_list(pages.limit(0), listed).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocked_pages_equal_trying_every_entry(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    entries = {r[0] for r in spark.read.parquet(f"{base}/blocked_urls.parquet").select("entry").collect()}
    want = sorted((r[0], _covering_entry(r[1], entries) or "")
                  for r in spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect())
    assert sorted((r[0], r[2] or "") for r in jobs.blocked_pages(spark, base).collect()) == want


def test_neighbours_equal_brute_force_when_all_is_searched(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((300, 8)).astype(np.float32)
    points[50:120] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest(table, table.where("vec_id % 10 = 0"), k=5, share=1.0, block=100).toPandas()
    exact = points.astype(float)
    assert set(got.query_id) == set(range(0, 300, 10))
    for query, part in got.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        want = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        part = part.sort_values("rank")
        assert part.vec_id.tolist() == want and np.allclose(part.score, scores[want], rtol=0, atol=1e-12)
    assert vectors.nearest(table.limit(0), table).count() == 0


def test_forest_finds_most_neighbours():
    points = np.random.default_rng(1).standard_normal((2000, 32))
    found = vectors.Forest(points)
    queries = points[:50]
    truth = np.argsort(-queries @ points.T, axis=1)[:, :20]
    seen = [np.concatenate([found.leaves[leaf] for leaf in leaves]) for leaves in found.visit(queries, vectors.SHARE)]
    assert np.mean([np.isin(t, s).mean() for t, s in zip(truth, seen)]) >= 0.9


def test_shards_are_even_and_mostly_stay(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    sizes = Counter(before.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    stayed = (before == after)[before != 9].mean()
    assert stayed > 0.8
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 100)
    rows = spark.createDataFrame([(i % 50, str(i)) for i in range(500)] + [(None, str(i)) for i in range(100)], "k long, x string")
    placed = sharding.place(rows, "k", names).toPandas()
    assert len(placed) == 600 and placed.dropna().groupby("k").shard.nunique().max() == 1
    assert placed[placed.k.isna()].shard.nunique() > 5


def test_documents_without_an_id_are_spread_over_shards(spark, tmp_path):
    spark.range(100).selectExpr("cast(null as long) as doc_id", "cast(id as string) as text", "id as slot") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    placed = jobs.document_shards(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "slot", "shard"] and placed.select("shard").distinct().count() > 5


def test_shards_are_written_whole(spark, tmp_path):
    rows = spark.range(200).selectExpr("id as doc_id")
    sharding.write_shards(rows, "doc_id", ["a", "b"], f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").groupBy("shard").count().count() == 2
    assert spark.read.parquet(f"{tmp_path}/out").select("doc_id").distinct().count() == 200
