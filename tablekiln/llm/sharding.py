"""Placing rows in shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its best free slot, until the table
is full. Shards then own nearly equal numbers of slots, and most slots keep
their owner when a shard is added or removed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekiln.core import col, unique_name

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The position in ``shards`` of each slot's owner. ``slots`` must be prime,
    and larger than the number of shards."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shards must have different names, at least one and no more than slots")
    first = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while free:
        for i in range(len(shards)):
            while owner[first[i]] >= 0:
                first[i] = (first[i] + step[i]) % slots
            owner[first[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS,
          slot_name: str = "slot", shard_name: str = "shard") -> DataFrame:
    """``df`` with each row's slot and shard, by a hash of ``key``.

    The table has one small row per slot, so it is broadcast and no row of
    ``df`` moves. Equal keys share a shard. Rows without a key are spread by
    all their columns, so they do not pile up in one shard.
    """
    clash = {slot_name, shard_name} & set(df.columns)
    if clash:
        raise ValueError(f"the table already has columns {sorted(clash)}; name others")
    owners = lookup_table(shards, slots)
    table = df.sparkSession.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owners.tolist())], f"`{slot_name}` int, `{shard_name}` string")
    slot = F.pmod(F.when(col(key).isNotNull(), F.xxhash64(col(key)))
                  .otherwise(F.xxhash64(*[col(c) for c in df.columns])), F.lit(slots)).cast("int")
    return df.withColumn(slot_name, slot).join(F.broadcast(table), slot_name).select(
        *[col(c) for c in df.columns], slot_name, shard_name)


def write_shards(df: DataFrame, key: str, shards: list[str], path: str, files_per_shard: int = 8) -> None:
    """Write ``df`` as one Parquet folder per shard under ``path``.

    A shard's rows are spread over ``files_per_shard`` tasks, so no task holds
    a whole shard.
    """
    part = unique_name(df, "part")
    placed = place(df, key, shards).withColumn(part, F.pmod(F.xxhash64(*[col(c) for c in df.columns], F.lit(1)),
                                                            F.lit(files_per_shard)))
    placed.repartition(len(shards) * files_per_shard, "shard", part).drop(part, "slot") \
        .write.partitionBy("shard").parquet(path)
