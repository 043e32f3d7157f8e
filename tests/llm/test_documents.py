"""Document operators against plain restatements on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tablekiln.llm import bpe, jobs, langid, neardup, packing, quality, toxicity
from tablekiln.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = [f"w{i}" for i in range(3000)]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts, **extra):
    rows = [(i, t, "note") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def _plain_groups(texts, length, percent):
    """All pairs, straight from the definition."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(length, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    # Small blocks send groups through the step that joins blocks.
    monkeypatch.setattr(neardup, "BLOCK", 8)
    texts = [None, "", "  \n", "one", "ONE", "one two three", "a\xa0b c d e", _text(1, 5000)]
    for base in range(6):
        words = _text(100 + base, 120).split()
        for copy in range(25):
            rng = random.Random(base * 100 + copy)
            changed = list(words)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    got = {r["doc_id"]: r for r in neardup.near_duplicates(_docs(spark, texts), length=4).collect()}
    sets, group = _plain_groups(texts, 4, 80)
    assert len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i]["n_shingles"], got[i]["component_id"]) == (len(sets[i]), group[i]), i
        assert got[i]["kept"] == (group[i] == i)


def test_texts_that_share_a_long_passage_stay_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    sizes = []
    compare = neardup._links_in_blocks

    def watched(members, *args):
        sizes.extend(r["count"] for r in members.groupBy("leader", "block").count().collect())
        return compare(members, *args)

    monkeypatch.setattr(neardup, "_links_in_blocks", watched)
    passage = _text(1, 100)
    texts = [f"{passage} {_text(100 + i, 60)}" for i in range(300)]
    texts += [f"{t} end" for t in texts[::10]]
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(_docs(spark, texts), length=4).collect()}
    assert [got[i] for i in range(len(texts))] == _plain_groups(texts, 4, 80)[1]
    assert max(sizes) <= 3 * 16


def test_variants_that_resemble_in_part_move_few_texts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 64)
    moved = []
    compare = neardup._links_in_blocks

    def watched(members, *args):
        moved.append(members.count())
        return compare(members, *args)

    monkeypatch.setattr(neardup, "_links_in_blocks", watched)
    passage = _text(1, 140)
    texts = [f"{passage} {_text(100 + i, 70)}" for i in range(600)]
    texts += [f"{t} end" for t in texts[::20]]
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(_docs(spark, texts), length=4).collect()}
    assert [got[i] for i in range(len(texts))] == [*range(600), *range(0, 600, 20)]
    assert sum(moved) <= len(texts)


def test_different_texts_with_one_id_are_judged_apart(spark):
    base = _text(1, 80)
    rows = [(1, base), (2, base + " end"), (2, _text(2, 80)), (None, _text(3, 80)), (None, _text(3, 80)), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("meta.url", F.lit("x")) \
        .withColumn("text_key", F.lit(1))
    kept = jobs.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(r["text"] for r in kept.collect())
    assert len(texts) == 3 and {_text(2, 80), _text(3, 80)} < set(texts)


def test_stages_keep_columns_with_unusual_names(spark, sf001):
    docs = read_table(spark, sf001, "documents").withColumn("meta.url", F.lit("x")).withColumn("counts", F.lit(1))
    for stage in (jobs.keep_known_languages, jobs.keep_good_texts):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()


def test_near_duplicates_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)],
                                 "doc_id long, text string")
    got = sorted(map(tuple, neardup.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True)], key=str)
    assert neardup.near_duplicates(rows.limit(0)).count() == 0


def test_quality_counts_and_verdict(spark):
    clean = [_text(i, 200) + "." for i in range(80)]
    # Made-up junk: shouting, and signs after every word.
    junk = [" ".join(w.upper() + "!!" for w in _text(i, 100).split()) for i in range(10)] + \
           [" ".join(w + "***" for w in _text(i, 100).split()) for i in range(10)]
    odd = [None, "", "a b c d e a b c d e x", "x | y\nx | y\n \n"]
    docs = _docs(spark, clean + junk + odd).withColumn("counts", quality.measures(F.col("text")))
    rows = {r["doc_id"]: r for r in quality.judge(docs, quality.fit(docs, "counts"), "counts").collect()}
    assert all(rows[i]["quality"]["kept"] for i in range(80))
    assert not any(rows[i]["quality"]["kept"] for i in range(80, 104))
    last = [rows[i]["counts"] for i in range(100, 104)]
    assert [c["n_words"] for c in last] == [0, 0, 11, 6]
    assert last[2]["n_repeat_words"] == 10 and last[2]["word_chars"] == 11
    assert (last[3]["n_symbols"], last[3]["n_dup_lines"]) == (2, 1)
    empty = docs.limit(0)
    assert quality.judge(empty, quality.fit(empty, "counts"), "counts").count() == 0


def test_repeated_words_match_the_definition():
    from tablekiln.llm.words import hash_words
    for seed in range(200):
        w = random.Random(seed).choices("abc", k=random.Random(seed).randint(0, 30))
        found = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, f in enumerate(found) if found.count(f) > 1 for k in range(5)}
        assert quality.repeated_words(hash_words([" ".join(w)])[0]) == len(covered)


def test_languages_are_told_apart(spark):
    english = "the quick brown fox jumps over the lazy dog while the others sleep in their house".split()
    german = "der schnelle braune fuchs springt über den faulen hund während die anderen schlafen".split()
    mixed = lambda words, i: " ".join(random.Random(i).choices(words, k=30))
    rows = [(i, mixed(english, i), "en") for i in range(40)] + [(100 + i, mixed(german, i), "de") for i in range(40)]
    rows += [(200, None, "en"), (201, "123 ...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = langid.fit(docs.where("doc_id % 2 = 0"))
    for r in langid.identify(docs, profiles).collect():
        want = "und" if r["doc_id"] >= 200 else r["lang"]
        assert r["language"]["lang_pred"] == want and 0 <= r["language"]["score"] <= 1
    assert langid.fit(docs.limit(0)) == {}
    assert langid.identify(docs, {}).first()["language"]["lang_pred"] == "und"


def test_a_language_is_learned_from_all_its_texts(spark):
    texts = [_text(i, 3) for i in range(2500)]
    learned = langid.fit(spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string"))["xx"]
    total = 0
    for grams, counts in map(langid.gram_counts, texts):
        total = total + counts / np.sqrt((counts.astype(float) ** 2).sum()) @ langid.gram_vectors(grams).astype(float)
    assert np.allclose(learned, total / np.linalg.norm(total), atol=1e-5)


def test_only_texts_in_a_learned_language_stay(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    # Made up for the test: French without labels stands for an unlearned language, shuffled letters for noise.
    noise = spark.createDataFrame([(-i, "".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz   ", k=2000)), None)
                                   for i in range(1, 21)], docs.schema)
    french = docs.where("lang = 'fr'").withColumn("lang", F.lit(None).cast("string"))
    mixed = docs.where("lang <> 'fr'").union(french).union(noise)
    kept = {r["lang"]: r["count"] for r in jobs.keep_known_languages(spark, mixed, "").groupBy("lang").count().collect()}
    had = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert kept.pop(None, 0) <= 0.05 * had.pop(None), (kept, had)
    assert sum(kept.values()) >= 0.995 * sum(had.values()), (kept, had)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert jobs.keep_known_languages(spark, unlabelled, "").count() == docs.where(r"text rlike '\\p{L}'").count() > 0


def test_toxic_texts_score_higher(spark):
    # Made-up insults stand for toxic words.
    rows = []
    for i in range(400):
        words = _text(i, 60).split()
        if i % 4 == 0:
            words[5:5] = ["you", random.Random(i).choice(["grobnik", "blarfoo", "snurgle"])]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300").select("doc_id", "text"), docs.where("doc_id < 300"))
    scored = model.score(docs.withColumn("features", F.lit(1)).where("doc_id >= 300")).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored) and len(scored) == 100
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.3 for r in model.score(odd).collect())
    assert toxicity.fit(docs, docs.limit(0)).score(odd).first()["score"] == 0.0


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    return ranks, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library(vocabulary):
    ranks, library = vocabulary
    rng = random.Random(1)
    signs = [*"'strevldmSTab1 2  \n\t\xa0　é漢٣!?.\x1c\x85🎉", "'re", "'ll", "'ve", " '"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20000)]
    texts += [None, "x'll " * 30000 + " '" * 10 + "ab" * 3000, " " * 70000 + "x", "<|endoftext|>"]
    tokenizer = bpe.Tokenizer(ranks)
    for text, packed in zip(texts, tokenizer.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text or "")
        assert tokenizer.decode(packed) == (text or "").encode()
        assert tokenizer.offsets(packed)[-1] == len((text or "").encode())


def test_new_pieces_are_merged_together(vocabulary, monkeypatch):
    ranks, library = vocabulary
    tokenizer = bpe.Tokenizer(ranks)
    alone = []
    monkeypatch.setattr(tokenizer, "merge", lambda piece: alone.append(piece) or bpe.Tokenizer.merge(tokenizer, piece))
    monkeypatch.setattr(bpe, "REMEMBERED", 500)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("aeioustrnßж", k=rng.randint(1, 20))) for _ in range(300)) for _ in range(60)]
    texts.append("ab" * 500)
    for text, packed in zip(texts, tokenizer.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
    assert alone == [texts[-1].encode()]


def test_encoding_round_trip_in_spark(spark, vocabulary):
    shared = bpe.share_ranks(spark, "byte_bpe_multi_50k.tiktoken")
    docs = _docs(spark, ["héllo wörld's", "", None])
    rows = docs.select("text", bpe.encoded(F.col("text"), shared).alias("ids")) \
        .withColumn("back", bpe.decoded(F.col("ids"), shared)) \
        .withColumn("t", bpe.round_trip(F.col("text"), shared)).collect()
    for r in rows:
        data = (r["text"] or "").encode()
        assert bytes(r["back"]) == data and r["t"]["decoded_sha256"] == hashlib.sha256(data).hexdigest()
        assert r["t"]["n_tokens"] == len(r["ids"])


def test_packing_keeps_every_token_and_every_rule(spark):
    rng = random.Random(3)
    rows = [(i, f"s{min(rng.randint(0, 9), 4)}", rng.choice([None, "c1", f"u{i}"]), rng.randint(1, 300)) for i in range(900)]
    rows += [(1000, None, None, 0), (1001, "s1", None, None), (1002, "s1", "c1", 2500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, cluster string, n_tokens long")
    unnamed = packing.pack(docs.withColumn("doc_id", F.lit(None).cast("long")), capacity=500, group=200).toPandas()
    assert unnamed.n_tokens.sum() == sum(r[3] or 0 for r in rows)
    assert unnamed.groupby("sequence").n_tokens.sum().max() <= 500 and unnamed.groupby("sequence").size().max() < 50
    got = packing.pack(docs, capacity=500, group=200).toPandas()
    about = {r[0]: r for r in rows}
    assert got.groupby("doc_id").n_tokens.sum().to_dict() == {r[0]: r[3] or 0 for r in rows}
    assert got[got.sequence.isna()].doc_id.tolist() == [1000, 1001]
    for _, part in got.dropna(subset=["sequence"]).groupby("sequence"):
        part = part.sort_values("position")
        ends = (part.position + part.n_tokens).tolist()
        assert part.position.tolist() == [0, *ends[:-1]] and ends[-1] <= 500
        clusters = [about[i][2] for i in part.doc_id if about[i][2]]
        assert len(set(clusters)) == len(clusters)
        sources = [about[i][1] for i in part.doc_id if about[i][1]]
        assert all(sources.count(s) <= packing.PER_SOURCE for s in set(sources))
    assert packing.pack(docs.limit(0)).count() == 0


def test_packed_lengths_are_those_of_the_tokenizer(spark, vocabulary):
    texts = ["the house of the people", "die Straßenbahnhaltestelle", _text(1, 3000), "", None]
    docs = _docs(spark, texts).withColumn("source", F.lit("a"))
    got = jobs.pack_documents(spark, docs, "").toPandas().groupby("doc_id").n_tokens.sum().to_dict()
    assert got == {i: len(vocabulary[1].encode_ordinary(t or "")) for i, t in enumerate(texts)}


def test_best_fit_takes_the_tightest_compatible_sequence():
    bins = packing.Bins(100, 2)
    assert bins.put(60, 1, 0) == (0, 0) and bins.put(70, 2, 0) == (1, 0)
    assert bins.put(30, 2, 0) == (0, 60)      # the tighter one holds this cluster
    assert bins.put(30, 0, 0) == (1, 70)
