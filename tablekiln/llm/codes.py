"""Short codes for vectors: each part of a vector becomes the number of its
nearest codebook entry.

All arithmetic is on integers and exact, so codes do not depend on how rows are
spread over tasks. Distances need dot products, which fast matrix products give
only for floating numbers. Integers are therefore split into a high and a low
limb, so small that float64 holds every sum of their products exactly (below
2**53); the four products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekiln.core import broadcast_if_small, checkpoint_table, col, quote, unique_name

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LIMB = 15
LARGEST = 1 << 28
ROWS = 8192


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices (or stacks of them) with entries within ``LARGEST``."""
    a_high, b_high = a >> LIMB, b >> LIMB
    a_low, b_low = a - (a_high << LIMB), b - (b_high << LIMB)

    def product(x, y):
        return (x.astype(np.float64) @ y.astype(np.float64)).astype(np.int64)

    return (product(a_high, b_high) << 2 * LIMB) + ((product(a_high, b_low) + product(a_low, b_high)) << LIMB) \
        + product(a_low, b_low)


def nearest(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each point, the first of equally near
    ones, and its squared distance: two arrays ``(part, row)``.

    ``points`` is ``(part, row, place)``, ``books`` ``(part, entry, place)``.
    """
    far = (books * books).sum(axis=2)[:, None, :] - 2 * exact_products(points, books.transpose(0, 2, 1))
    best = far.argmin(axis=2)
    return best, np.take_along_axis(far, best[..., None], 2)[..., 0] + (points * points).sum(axis=2)


def _integers(batch: pa.RecordBatch, name: str, parts: int) -> np.ndarray:
    """A batch's vectors as integers ``(part, row, place)``."""
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE}")
    return whole.astype(np.int64).reshape(len(batch), parts, -1).transpose(1, 0, 2)


def _pieces(batches, rows: int = ROWS):
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def complete(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector exists and holds finite numbers only."""
    return table.where(f"size({quote(vector)}) > 0 and "
                       f"forall({quote(vector)}, x -> x is not null and abs(x) < double('infinity'))")


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part, as integers ``(part, entry, place)``."""

    books: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()

    def encode(self, table: DataFrame, vector: str = "embedding", keep=("vec_id",)) -> DataFrame:
        """The columns ``keep`` of every complete row with its ``code`` (two
        hexadecimal digits for each part) and ``error``, the squared distance
        to what the code stands for."""
        books, keep = self.books, list(keep)

        def run(batches):
            for batch in _pieces(batches):
                best, far = nearest(_integers(batch, "_vector", len(books)), books)
                packed = best.T.astype(np.uint8).tobytes().hex()
                width = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k) for k in keep], pa.array([packed[i:i + width] for i in range(0, len(packed), width)], pa.string()),
                     pa.array(far.sum(axis=0))], [*keep, "code", "error"])

        rows = complete(table, vector).select(*map(col, keep), col(vector).alias("_vector"))
        schema = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
        return rows.mapInArrow(run, f"{schema}, code string, error long")


def fit(table: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = PARTS,
        entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks after ``rounds`` of assigning every vector and moving each entry
    to the floor of its parts' mean; an entry without parts stays.

    Entries start as the vectors with the smallest keys (of fewer vectors, all).
    Vectors must have one length, a multiple of ``parts``, and components
    within 65,536. Without any complete vector the codebooks have no entries.

    Each round adds up sums in the tasks; ``parts * entries`` rows reach the driver.
    """
    rows = complete(table, vector).select(col(vector).alias("_vector"), col(key).alias("_key"))
    first = rows.orderBy(F.col("_key").asc_nulls_last(), "_vector").limit(entries).select("_vector").collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    start = np.array([r["_vector"] for r in first], np.float64)
    books = np.floor(start * SCALE).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def sums(books: np.ndarray):
        def run(batches):
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in _pieces(batches):
                points = _integers(batch, "_vector", parts)
                best = nearest(points, books)[0]
                for part in range(parts):
                    np.add.at(total[part], best[part], points[part])
                    count[part] += np.bincount(best[part], minlength=books.shape[1])
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count.ravel()[used]),
                 pa.array(total.reshape(count.size, -1)[used].tolist(), pa.list_(pa.int64()))], ["entry", "n", "total"])
        return run

    for _ in range(rounds):
        width = books.shape[2]
        found = rows.select("_vector").mapInArrow(sums(books), "entry long, n long, total array<long>") \
            .groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)])
        moved = books.reshape(-1, width).copy()
        for row in found.collect():
            moved[row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
        books = moved.reshape(books.shape)
    return Codebooks(books)


def with_group_error(coded: DataFrame, label: str) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows with the same label added up; nulls are one label."""
    coded = checkpoint_table(coded)
    name = unique_name(coded, "group")
    totals = checkpoint_table(coded.groupBy(col(label).alias(name)).agg(F.sum("error").alias("label_error")))
    return coded.join(broadcast_if_small(totals), col(label).eqNullSafe(col(name))).drop(name)
