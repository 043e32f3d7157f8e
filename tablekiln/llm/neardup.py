"""Near-duplicate documents: a multi-index join of MinHash signatures in
Hamming space, confirmed on the full sets of word shingles.

Each distinct shingle set gets a signature of ``SYMBOLS`` symbols of eight
bits; two sets agree in a symbol with about their Jaccard similarity. The first
``CHUNKS * CHUNK`` symbols are split into chunks. By the pigeonhole principle,
signatures that differ there in fewer than ``CHUNKS * (errors + 1)`` symbols
have a chunk with at most ``errors`` of them. With one error allowed, a chunk
is indexed once for each symbol that may be wrong, leaving that symbol out, so
every pair under that distance meets in at least one bucket. At a similarity of
0.8, a pair fails to meet with a probability of 2 in 100,000.

Documents of a bucket are not paired with one another. They are gathered
around the bucket's smallest id in blocks of bounded size. There the distances
of whole signatures tell which documents may have a partner, and only their
texts are fetched. Each block yields only the links that connect its documents.
Documents that many others resemble only in part, such as filled-in forms, are
told apart by their rarest shingles before they are compared further.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekiln.core import checkpoint_table, col

from .components import connected_components
from .words import grouped, hash_words, mix, shingles

SYMBOLS, CHUNKS, CHUNK = 160, 10, 6
SLACK = 4.3
BLOCK = 512
SALTS = 32
SLOTS = 1 << 18
_FACTORS = np.random.default_rng(60).integers(1, 2**32, SYMBOLS, dtype=np.uint32) | np.uint32(1)


def signature(found: np.ndarray) -> np.ndarray:
    """The eight-bit MinHash symbols of a non-empty shingle set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SYMBOLS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(lowest, (short[start:start + 4096, None] * _FACTORS).min(axis=0), out=lowest)
    return (mix(lowest.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def chunk_keys() -> Column:
    """One key for each chunk of ``symbols`` and each symbol of it that is left out."""
    return F.expr(f"""transform(sequence(0, {CHUNKS * CHUNK - 1}), i -> xxhash64(i,
        substring(symbols, i - i % {CHUNK} + 1, i % {CHUNK}), substring(symbols, i + 2, {CHUNK - 1} - i % {CHUNK})))""")


def _describe(length: int):
    def run(batches):
        for batch in batches:
            sets = [shingles(w, length) for w in hash_words(batch["text"], lower=True)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "symbols": [signature(s).tobytes() if len(s) else None for s in sets]})
    return run


def fewest_equal(percent: int) -> int:
    """Texts as similar as ``percent`` agree in at least so many symbols, but for 1 pair in 100,000."""
    share = min(percent, 100) / 100
    return int(SYMBOLS * share - SLACK * np.sqrt(SYMBOLS * share * (1 - share)))


def _has_partner(symbols: np.ndarray, own: np.ndarray, fewest: int) -> np.ndarray:
    """Which signatures of a block agree in ``fewest`` symbols with one of another component."""
    found = np.zeros(len(symbols), bool)
    step = max(1, (1 << 22) // symbols.size)
    for at in range(0, len(symbols), step):
        equal = np.count_nonzero(symbols[at:at + step, None] == symbols[None], axis=2)
        found[at:at + step] = ((equal >= fewest) & (own[at:at + step, None] != own[None])).any(axis=1)
    return found


def _screen(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members(leader, block, doc_id, own)`` whose signature is near
    one of another component ``own`` in their block."""
    fewest = fewest_equal(percent)

    def run(batches):
        for group in grouped(batches, ["leader", "block"]):
            symbols = np.frombuffer(b"".join(group["symbols"]), np.uint8).reshape(len(group), SYMBOLS)
            near = _has_partner(symbols, group["own"].to_numpy(), fewest)
            if near.any():
                yield group.loc[near, ["leader", "block", "doc_id"]]

    return checkpoint_table(
        members.join(signed.select("doc_id", "symbols"), "doc_id").repartition("leader", "block")
        .sortWithinPartitions("leader", "block").mapInPandas(run, "leader long, block long, doc_id long"))


def _connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents of one block as all its links would.

    Every document outside the first one's component is compared with the
    whole block through a shared index of shingles; those inside are already
    connected with each other.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes = np.array([len(s) for s in sets])
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i, own in enumerate(sets):
        if i and root(i) == root(0):
            continue
        low, high = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        shared = np.zeros(len(sets), np.int64)
        for at in range(0, len(own), 4096):
            lo, n = low[at:at + 4096], (high - low)[at:at + 4096]
            where = np.arange(n.sum()) + np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n)
            shared += np.bincount(owner[where], minlength=len(sets))
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        for j in np.flatnonzero(near):
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, int(j)))
    return links


def _links_in_blocks(members: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Confirmed connecting links ``(a, b)`` within each ``(leader, block)`` of ``members``."""
    def run(batches):
        for group in grouped(batches, ["leader", "block"]):
            ids = group["doc_id"].tolist()
            sets = [shingles(w, length) for w in hash_words(group["text"], lower=True)]
            links = _connecting_links(sets, percent) if len(ids) > 1 else []
            yield pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"]).astype("int64")

    return (members.join(texts, "doc_id").repartition("leader", "block")
            .sortWithinPartitions("leader", "block", "doc_id")
            .mapInPandas(run, "a long, b long"))


def _join_few(rows: DataFrame, few: DataFrame, how: str) -> DataFrame:
    """``rows`` joined by leader to a small row of each; a leader with very many
    documents is spread over ``SALTS`` tasks."""
    spread = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(spread, ["leader", "salt"], how).drop("salt")


def _gather(keyed: DataFrame) -> DataFrame:
    """``(leader, doc_id)``: the documents of each bucket of ``keys`` around its smallest id."""
    buckets = keyed.select("doc_id", F.explode("keys").alias("key"))
    leaders = buckets.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").select("key", "leader")
    return checkpoint_table(buckets.join(leaders, "key").select("leader", "doc_id").distinct())


def _rare_shingles(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``(doc_id, keys)``: so many of each document's rarest shingles that any
    two documents as similar as ``percent`` have one of them in common.

    That holds for any order of shingles that all documents share. This one
    goes by counts of ``SLOTS`` groups of shingles, so its size is fixed.
    """
    def count(batches):
        totals = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for words in hash_words(batch["text"], lower=True):
                np.add.at(totals, _slots(shingles(words, length)), 1)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"slot": used, "n": totals[used]})

    totals = np.zeros(SLOTS, np.int64)
    for slot, n in texts.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        totals[slot] = n
    shared = texts.sparkSession.sparkContext.broadcast(totals)

    def choose(batches):
        for batch in batches:
            keys = []
            for words in hash_words(batch["text"], lower=True):
                found = shingles(words, length)
                order = np.lexsort((found, shared.value[_slots(found)]))
                keys.append(found[order[:len(found) + 1 + -percent * len(found) // 100]].view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": keys})

    return checkpoint_table(texts.mapInPandas(choose, "doc_id long, keys array<long>"))


def _slots(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(SLOTS)).astype(np.int64)


def _block_pairs(around: DataFrame, groups: DataFrame) -> DataFrame:
    """``(leader, block, doc_id, own)``: blocks of bounded size in which every two
    documents around a leader meet, unless both are in its largest component."""
    members = checkpoint_table(_with_component(around, groups))
    sizes = members.groupBy("leader", "own").agg(F.count("*").alias("n")) \
        .groupBy("leader").agg(F.max(F.struct("n", "own")).alias("main"), F.sum("n").alias("n")) \
        .where("n > main.n") \
        .select("leader", F.col("main.own").alias("main"), F.ceil((F.col("n") - F.col("main.n")) * 2 / BLOCK).alias("others"),
                F.ceil(F.col("main.n") * 2 / BLOCK).alias("mains"))
    halves = _join_few(members, sizes, "inner").withColumn("half", F.expr(
        "if(own = main, others + pmod(xxhash64(doc_id), mains), pmod(xxhash64(doc_id), others))"))
    return halves.withColumn("with", F.explode(F.expr("sequence(0L, others + if(own = main, 0L, mains) - 1)"))) \
        .where("half <> with") \
        .select("leader", (F.least("half", "with") * (F.col("others") + F.col("mains")) + F.greatest("half", "with"))
                .alias("block"), "doc_id", "own")


def _with_component(around: DataFrame, groups: DataFrame) -> DataFrame:
    """``around`` with the component ``own`` of each document, itself if it has no link."""
    return around.join(groups.toDF("doc_id", "own"), "doc_id", "left") \
        .select("leader", "doc_id", F.coalesce("own", "doc_id").alias("own"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    length: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``.

    Two texts are linked if their sets of lower-cased ``length``-word shingles
    have a Jaccard similarity of at least ``percent``/100. ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the row that has it.

    A text of fewer words is one shingle; a null text or one without words has
    none and is linked with nothing. A row without an id is compared with
    nothing, has no component and is kept. Rows that repeat an id are one
    document for the links, and all of them carry its component. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(col(doc_id).cast("long").alias("doc_id"), col(text).cast("string").alias("text"))
    described = checkpoint_table(rows.mapInPandas(
        _describe(length), "doc_id long, n_shingles long, digest binary, symbols binary"))
    alike = checkpoint_table(described.where("doc_id is not null and digest is not null").groupBy("digest")
                             .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.first("symbols").alias("symbols")))

    around = _gather(alike.select("doc_id", chunk_keys().alias("keys")))
    large = checkpoint_table(around.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"))
    placed = _join_few(around, large, "left").select(
        "leader", "doc_id", F.col("doc_id").alias("own"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
    # The leader joins every block, so that most documents are connected through it.
    members = _screen(placed.withColumn("block", F.explode(F.expr(
        "if(doc_id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"))).drop("blocks"), alike, percent)
    busy = checkpoint_table(_join_few(around, large.select("leader"), "left_semi"))
    needed = members.select("doc_id").union(busy.select("doc_id")).distinct()
    texts = checkpoint_table(rows.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    links = checkpoint_table(_links_in_blocks(members, texts, length, percent))
    groups = connected_components(links)

    # Blocks of one group share only their leader. Where some documents are not connected with it,
    # the group's documents are gathered anew, around the shingles that few of them have.
    apart = _with_component(busy, groups).groupBy("leader").agg(F.min("own").alias("low"), F.max("own").alias("high")) \
        .where("low < high").select("leader")
    mixed = checkpoint_table(_join_few(busy, apart, "left_semi").select("doc_id").distinct())
    if not mixed.isEmpty():
        rare = _rare_shingles(texts.join(mixed, "doc_id", "left_semi"), length, percent)
        more = checkpoint_table(_links_in_blocks(
            _screen(_block_pairs(_gather(rare), groups), alike, percent), texts, length, percent))
        if not more.isEmpty():
            groups = connected_components(links.union(more))

    # A hot digest is spread over salts before its component is joined to its rows.
    found = alike.join(groups.toDF("doc_id", "component"), "doc_id", "left") \
        .where("n > 1 or component is not null") \
        .select("digest", F.coalesce("component", "doc_id").alias("component"),
                F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (described.select("doc_id", "n_shingles", "digest")
            .withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
            .join(found, ["digest", "salt"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
