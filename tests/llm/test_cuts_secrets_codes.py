"""Infill cuts, secret scans and vector codes against plain restatements, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from tablekiln.llm import codes, infill, jobs, secrets


def _odd_texts(signs: str, n: int) -> list[str | None]:
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(n)]
    shared = "".join(rng.choices("abc dé漢🎉.", k=6000))
    return texts + [None, "", "a" * 30_000, "é" * 20_000, shared, "x" + shared + "y" + shared, "ab " * 9000]


def test_chunks_give_back_the_text_and_repeat():
    rng = np.random.default_rng(2)
    passage = rng.integers(32, 127, 40_000, dtype=np.uint8).tobytes()
    for data in (b"", b"a", b"a" * 50_000, passage):
        found = infill.chunks(data)
        assert b"".join(found) == data
        assert all(infill.SHORTEST <= len(c) <= infill.LONGEST for c in found[:-1])
    moved = infill.chunks(b"something else first " * 20 + passage)
    assert len(set(infill.chunks(passage)) & set(moved)) > 0.8 * len(set(moved))


def test_cuts_equal_the_definition():
    rng = random.Random(3)
    for text in _odd_texts("aZ é漢🎉.\n1<", 3000):
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
        first, second = rng.getrandbits(32), rng.getrandbits(32)
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        assert infill.cut(text, first, second) == (len(units), len("".join(units[:low])), len("".join(units[:high])))


def test_texts_are_rearranged_and_restored(spark):
    texts = _odd_texts("aZ é漢🎉.\n1<PSM>", 300) + ["a <M> b", "<P>"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id here", 7), (3, "same id again", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    made = infill.rearrange(docs).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    got = {(r["doc_id"], r["back"]): r for r in made.collect()}
    forms = set()
    for doc_id, text, _ in rows:
        text = text or ""
        r = got[doc_id, text]
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        n, low, high = infill.cut(text, h[0], h[1])
        a, b, c = text[:low], text[low:high], text[high:]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", low, high - low, f"<S>{c}<P>{a}<M>{b}")
        else:
            want = ("psm", low, high - low, f"<P>{a}<S>{c}<M>{b}")
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (n, *want)
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"} and infill.rearrange(docs.limit(0)).count() == 0


def _plain_spans(text):
    found = []
    for kind, pattern, flags in (("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
                                 ("access", "AKIA[A-Z0-9]+", 0), ("hex", "[0-9a-f]+", 0)):
        for m in re.finditer(pattern, text or "", flags):
            if {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]():
                found.append((m.start(), ("assign", "access", "hex").index(kind), kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(found)]


def test_credentials_equal_plain_search():
    # Made-up credentials, whole and broken.
    rng = random.Random(8)
    parts = ["password", "PassWd", "toKEN", "secret", "api_key", "APIKEY", '"', "'", " ", ":", "=", "abc123", "x", "é", "ſecret", "漢",
             "AKIA", "ABCDEFGHIJKLMNOP", "0123456789ab", "deadbeef", "cafe", "\n", "token=", "g"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert secrets.find(text) == _plain_spans(text), text
    for text in (None, "", "f" * 100_000, "token" * 20_000, "token=" * 9000, "é" * 5000 + "password: hunter22"):
        assert secrets.find(text) == _plain_spans(text)


def test_found_credentials_are_counted(spark, tmp_path):
    # Made-up credentials.
    texts = ["é token: abcdef1 " + "0a" * 15 + " AKIA" + "Z" * 16, "password=short1, api_key='0123456'", "none", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.document_secrets(spark, str(tmp_path)).collect():
        spans = _plain_spans(texts[r["doc_id"]])
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
        assert r["spans"] == ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest()


def test_tokens_are_reported_only_with_their_checksum(spark):
    # Made-up tokens with a computed checksum.
    body = "abcdefghijABCDEFGHIJ0123456789"
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets.BASE_62[digit] + digits
    good = f"é ghp_{body}{digits} and npm_{body}{digits}"
    assert secrets.find(good) == [("github", 2, 42), ("npm", 47, 87)]
    assert secrets.find(good.replace("J0", "K0")) == secrets.find(good.replace(digits, digits + "x")) == []
    docs = spark.createDataFrame([(1, good), (2, None), (3, "")], "doc_id long, text string")
    got = docs.select("doc_id", secrets.listed(secrets.spans(F.col("text"))).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in got} == {1: "github:2:42,npm:47:87", 2: "", 3: ""}


def test_products_of_integers_are_exact():
    rng = np.random.default_rng(4)
    a = rng.integers(-codes.LARGEST, codes.LARGEST, (3, 50, 8))
    b = rng.integers(-codes.LARGEST, codes.LARGEST, (3, 8, 16))
    want = np.einsum("pij,pjk->pik", a.astype(object), b.astype(object))
    assert (codes.exact_products(a, b) == want).all()


def _plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by loops over Python integers."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = {r[0]: [[math.floor(4096 * x) for x in r[1][p * width:(p + 1) * width]] for p in range(parts)] for r in kept}
    books = [[cut[r[0]][p] for r in kept[:entries]] for p in range(parts)]

    def assign(part, p):
        far = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut.values():
                members[assign(c[p], p)[0]].append(c[p])
            new.append([[sum(v) // len(m) for v in zip(*m)] if m else e for m, e in zip(members, books[p])])
        books = new
    coded = {k: [assign(c[p], p) for p in range(parts)] for k, c in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {k: ("".join(f"{i:02x}" for i, _ in v), sum(d for _, d in v)) for k, v in coded.items()}, digest


def test_codes_equal_plain_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((400, 32)).astype(np.float32)
    points[100:220] = points[0]
    rows = [(i, p.tolist(), None if i % 7 == 0 else i % 3) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [float("nan")] * 32, 1), (902, [None] * 32, None), (903, [float("inf")] * 32, 1), (904, [], 1)]
    for name, part in (("all", rows + odd), ("few", rows[:5] + odd)):
        base = f"{tmp_path}/{name}"
        spark.createDataFrame(part, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(f"{base}/embeddings.parquet")
        got = {r["vec_id"]: r for r in jobs.vector_codes(spark, base).collect()}
        want, digest = _plain_codes(part)
        assert {k: (r["code"], r["error"]) for k, r in got.items()} == want
        labels = {r[0]: r[2] for r in part}
        for k, r in got.items():
            assert r["label_error"] == sum(e for j, (_, e) in want.items() if labels[j] == labels[k])
            assert r["codebooks_sha256"] == digest
    spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/odd/embeddings.parquet")
    assert jobs.vector_codes(spark, f"{tmp_path}/odd").count() == 0
