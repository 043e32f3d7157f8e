"""Packing documents into training sequences of fixed length.

Documents go into the fullest sequence that has room for them (best fit,
longest first). A sequence never holds two copies of one duplicate cluster, nor
more than a few documents of one source. Every open sequence carries both
facts as bitmaps; the search goes on from the tightest fit to the next until
a sequence is compatible.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekiln.core import checkpoint_table, col

from .words import grouped

CAPACITY = 2048
GROUP = 4096
PER_SOURCE = 4


class Bins:
    """Open sequences, found by the room they have left."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self.capacity, self.per_source = capacity, per_source
        self.by_room: dict[int, list[list]] = {}
        self.rooms = 0
        self.count = 0

    def put(self, size: int, cluster: int, source: int) -> tuple[int, int]:
        """Place one document; returns the sequence's number and the place in it.

        ``cluster`` and ``source`` are bitmaps with one bit, or 0 for none.
        """
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for at, found in enumerate(self.by_room[room]):
                if not (found[1] & cluster or found[2][-1] & source):
                    del self.by_room[room][at]
                    if not self.by_room[room]:
                        self.rooms ^= 1 << room
                    return self._add(found, room, size, cluster, source)
            rooms &= rooms - 1
        self.count += 1
        return self._add([self.count - 1, 0, [0] * self.per_source], self.capacity, size, cluster, source)

    def _add(self, found: list, room: int, size: int, cluster: int, source: int) -> tuple[int, int]:
        found[1] |= cluster
        # The n-th bitmap holds the sources with at least n documents here.
        for n, sources in enumerate(found[2]):
            if not sources & source:
                found[2][n] |= source
                break
        left = room - size
        if left:
            self.by_room.setdefault(left, []).append(found)
            self.rooms |= 1 << left
        return found[0], self.capacity - room


def _bits(values: pd.Series, repeated_only: bool) -> list[int]:
    """A one-bit bitmap per value; 0 for a null, or for a value that cannot clash."""
    counts = values.value_counts()
    if repeated_only:
        counts = counts[counts > 1]
    bit = {v: 1 << i for i, v in enumerate(sorted(counts.index))}
    return [bit.get(v, 0) for v in values]


def pack(docs: DataFrame, doc_id: str = "doc_id", length: str = "n_tokens", source: str = "source",
         cluster: str = "cluster", capacity: int = CAPACITY, per_source: int = PER_SOURCE,
         group: int = GROUP) -> DataFrame:
    """Where each document goes: ``(doc_id, start, n_tokens, sequence, position)``.

    ``start`` counts the document's tokens before the row's piece, ``position``
    the sequence's. A document longer than ``capacity`` is cut into pieces:
    full ones are sequences of their own, and the rest is packed like any
    document. Nothing is dropped; a document without tokens, or with a null
    length, keeps one row without a sequence. Null sources and clusters never
    clash.

    Documents are dealt by hash into groups of about ``group`` pieces, which
    are packed side by side, so a task's memory does not grow with the table.
    Each row is dealt by itself, so rows without an id or with the same one
    spread as well as others.
    """
    rows = checkpoint_table(docs.select(
        col(doc_id).alias("doc_id"), F.coalesce(F.greatest(col(length).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.xxhash64(col(source)).alias("source"), col(source).isNull().alias("no_source"),
        F.xxhash64(col(cluster)).alias("cluster"), col(cluster).isNull().alias("no_cluster"),
        F.monotonically_increasing_id().alias("row")))
    groups = rows.count() // group + 1
    full = rows.where(f"size >= {capacity}").select(
        "doc_id", "row", F.explode(F.expr(f"sequence(0L, size div {capacity} - 1)")).alias("n")).select(
        "doc_id", (F.col("n") * capacity).alias("start"), F.lit(capacity).cast("long").alias("n_tokens"),
        F.concat_ws("-", F.lit("full"), "row", "n").alias("sequence"), F.lit(0).cast("long").alias("position"))
    empty = rows.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("n_tokens"),
                                          F.lit(None).cast("string").alias("sequence"),
                                          F.lit(None).cast("long").alias("position"))
    rest = rows.where(f"size % {capacity} > 0").withColumn("start", F.expr(f"size div {capacity} * {capacity}")) \
        .withColumn("n_tokens", F.col("size") % capacity) \
        .withColumn("part", F.pmod(F.xxhash64("row", F.lit(3)), F.lit(groups)))

    def run(batches):
        for part in grouped(batches, ["part"]):
            bins = Bins(capacity, per_source)
            clusters = _bits(part["cluster"].where(~part["no_cluster"]), True)
            sources = _bits(part["source"].where(~part["no_source"]), False)
            placed = [bins.put(*item) for item in zip(part["n_tokens"].tolist(), clusters, sources)]
            yield pd.DataFrame({"doc_id": part["doc_id"], "start": part["start"], "n_tokens": part["n_tokens"],
                                "sequence": [f"{part['part'][0]}-{n}" for n, _ in placed],
                                "position": [p for _, p in placed]})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    packed = rest.repartition("part").sortWithinPartitions("part", F.desc("n_tokens"), "cluster", "doc_id") \
        .mapInPandas(run, f"doc_id {id_type}, start long, n_tokens long, sequence string, position long")
    return packed.union(full).union(empty)
