"""URL filtering with a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those keys of the
corpus that pass the first without being listed, the third those listed keys
that pass the second, and so on until no key is mistaken. A key of the corpus
is listed exactly if the number of filters it passes in a row is odd. Looking a
URL up needs no join, and the answer is exact for every key the cascade was
built over.

The first filter is so exact that it mistakes no more keys of the corpus than
are listed. So the list bounds every filter, however large the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count as count_up

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekiln.core import checkpoint_table, col

from .words import mix

# Every filter gets at least this many bits for each of its keys.
BITS_PER_KEY = 12
MAX_BITS = 1 << 28

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Orders strings by falling length, then by code point.
LONGEST_FIRST = """(a, b) -> case when length(a) <> length(b) then length(b) - length(a)
                                  when a < b then -1 when a > b then 1 else 0 end"""


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_keys(host_name: str, path_name: str, depth: int) -> Column:
    """The keys that may list a URL: each domain it belongs to, with each
    leading folder of its path up to ``depth`` slashes. Longest key first."""
    return F.expr(f"""
        array_sort(flatten(transform(sequence(1, size(split({host_name}, '[.]'))), d ->
            transform(sequence(1, least({depth}, length({path_name}) - length(replace({path_name}, '/', '')))), s ->
                concat(substring_index({host_name}, '.', -d), substring_index({path_name}, '/', s), '/')))),
            {LONGEST_FIRST})""")


def key_hash(key: Column, seed: int = 0) -> Column:
    """The 64-bit hash under which a cascade with this seed knows a key."""
    return F.xxhash64(key, F.lit(seed))


@dataclass
class BloomFilter:
    """One level of a cascade."""

    level: int
    bits: int
    hashes: int
    words: np.ndarray | None = None

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """The bits that each key hash sets."""
        seeds = (np.arange(self.hashes) + 1000 * self.level + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(keys.astype(np.uint64)[:, None] ^ seeds) % np.uint64(self.bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        at = self.positions(keys)
        return (self.words[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


@dataclass
class Cascade:
    """Alternating Bloom filters; ``contains`` takes what ``hash`` gives for a key."""

    filters: list[BloomFilter]
    seed: int = 0

    def hash(self, key: Column) -> Column:
        return key_hash(key, self.seed)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        depth = np.zeros(len(hashes), np.int64)
        inside = np.arange(len(hashes))
        for level in self.filters:
            inside = inside[level.passes(hashes[inside])]
            depth[inside] += 1
        return depth % 2 == 1

    def contains_lists(self, column: pd.Series) -> list[np.ndarray]:
        """``contains`` for each hash in a column of arrays."""
        flat = np.concatenate([np.asarray(v, np.int64) for v in column] or [np.zeros(0, np.int64)])
        return np.split(self.contains(flat), np.cumsum([len(v) for v in column])[:-1])


def _filter(keys: DataFrame, level: int, count: int, others: int) -> BloomFilter:
    """One filter over the ``count`` hashes of ``keys(h)`` that lets at most
    about ``count`` of ``others`` further keys pass. The tasks find the bits;
    only the bits reach the driver."""
    per_key = max(BITS_PER_KEY, math.ceil(math.log2(max(others / count, 1)) / math.log(2)))
    made = BloomFilter(level, max(64, count * per_key + 63 & ~63), round(per_key * math.log(2)))
    if made.bits > MAX_BITS:
        raise ValueError(f"{count} keys need more than {MAX_BITS} bits; split the list and filter once per part")

    def run(batches):
        for batch in batches:
            at = np.unique(made.positions(batch["h"].to_numpy()))
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64),
                                "bit": 1 << (at & np.uint64(7)).astype(np.int64)})

    rows = keys.mapInPandas(run, "byte long, bit long").groupBy("byte").agg(F.expr("bit_or(bit)").alias("v")).toPandas()
    words = np.zeros(made.bits // 8, np.uint8)
    words[rows["byte"].to_numpy(np.int64)] = rows["v"].to_numpy(np.int64).astype(np.uint8)
    made.words = words
    return made


def build_cascade(listed: DataFrame, universe: DataFrame, size: int | None = None) -> Cascade:
    """A cascade that is exact for every key of ``universe(key)``.

    ``listed(key)`` may repeat keys and hold keys outside the universe. An
    empty list gives a cascade that contains nothing. ``size`` is the number of
    rows of ``universe``, if known.
    """
    keys = universe.select("key").where("key is not null")
    wanted = checkpoint_table(listed.select("key").where("key is not null").distinct())
    count = wanted.count()
    if not count:
        return Cascade([])
    size = keys.count() if size is None else size
    for seed in count_up():
        inside = wanted.select(key_hash(F.col("key"), seed).alias("h"))
        filters = [_filter(inside, 0, count, size)]
        # Only keys that pass the first filter are compared with the list itself.
        outside = checkpoint_table(keys.where(_passing(filters[0])(key_hash(F.col("key"), seed))).distinct()
                                   .join(wanted, "key", "left_anti").select(key_hash(F.col("key"), seed).alias("h")))
        # No filter tells keys with the same hash apart, so those need another hash.
        if outside.join(inside, "h", "left_semi").isEmpty():
            break
    others, count = count, outside.count()
    while count:
        inside, outside = outside, inside
        filters.append(_filter(inside, len(filters), count, others))
        outside = checkpoint_table(outside.where(_passing(filters[-1])(F.col("h"))))
        others, count = count, outside.count()
    return Cascade(filters, seed)


def _passing(level: BloomFilter):
    """Whether a key hash passes a filter."""
    @F.pandas_udf("boolean")
    def run(hashes: pd.Series) -> pd.Series:
        return pd.Series(level.passes(hashes.to_numpy()))
    return run


def judge(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, url: str = "url",
          page_id: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` maps a key, a domain with a leading folder such as
    ``example.com/en/``, to ``allow`` or ``block``. A rule fits its domain and
    all subdomains if the URL's path starts with the rule's folder; the longest
    one decides. Where none fits, the URL is blocked if its host or a domain
    above it is in ``blocked_hosts(host)``, and else allowed. A null URL, or
    one without ``://``, has an empty host and path and is allowed.
    """
    depth = max([k.count("/") for k in rules] or [1])
    spark = pages.sparkSession
    rows = pages.select(col(page_id).alias("page_id"), host(col(url).cast("string")).alias("host"),
                        path(col(url).cast("string")).alias("path"))
    keyed = rows.withColumn("keys", F.when((F.col("host") != "") & F.col("path").startswith("/"),
                                           site_keys("host", "path", depth))
                            .otherwise(F.array().cast("array<string>")))
    keyed = keyed.withColumn("sites", F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), d -> concat(substring_index(host, '.', -d), '//'))"))
    universe = keyed.select(F.explode(F.concat("keys", "sites")).alias("key"))
    lists = {verdict: spark.createDataFrame([(k,) for k, v in rules.items() if v == verdict], "key string")
             for verdict in ("allow", "block")}
    lists["site"] = blocked_hosts.select(F.concat("host", F.lit("//")).alias("key"))
    size = universe.count()
    cascades = {name: build_cascade(keys, universe, size) for name, keys in lists.items()}

    def decide(batches):
        for batch in batches:
            found = [cascades[name].contains_lists(batch[name]) for name in ("allow", "block", "site")]
            out = []
            for own, allow, block, site in zip(batch["keys"], *found):
                fits = np.flatnonzero(allow | block)
                if len(fits):
                    out.append((own[fits[0]], "block" if block[fits[0]] else "allow"))
                else:
                    out.append((None, "block" if site.any() else "allow"))
            verdicts = pd.DataFrame(out, batch.index, ["rule", "verdict"], dtype=object)
            yield pd.concat([batch[["page_id", "host", "path"]], verdicts], axis=1)

    hashed = [F.transform(c, cascades[name].hash).alias(name) for c, name in (("keys", "allow"), ("keys", "block"), ("sites", "site"))]
    text = [T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")]
    return keyed.select("page_id", "host", "path", "keys", *hashed).mapInPandas(
        decide, T.StructType([rows.schema["page_id"], *text]))


def hosts_with_terms(pages: DataFrame, terms: list[str], url: str = "url") -> DataFrame:
    """``(host)``: the distinct hosts of ``pages`` with one of ``terms`` as a whole
    part of their name, between dots and hyphens."""
    hosts = pages.select(host(col(url).cast("string")).alias("host")).where("host <> ''").distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*[F.lit(t) for t in terms])))


def entry_keys(entries: DataFrame, entry: str = "entry") -> DataFrame:
    """``(key)``: the entries of a block list, each a host or a host and path,
    without spaces around them and one final ``/``, the host in lower case.
    Entries without a host are left out."""
    clean = entries.select(F.regexp_replace(F.trim(col(entry).cast("string")), r"/\z", "").alias("clean")) \
        .withColumn("host", F.substring_index("clean", "/", 1)).where("host <> ''")
    return clean.select(F.concat(F.translate("host", UPPER, UPPER.lower()), F.expr("substr(clean, length(host) + 1)"))
                        .alias("key"))


def blocked_by_list(pages: DataFrame, entries: DataFrame, url: str = "url", page_id: str = "page_id",
                    entry: str = "entry") -> DataFrame:
    """``(page_id, blocked, blocked_by)`` for every row of ``pages``: the longest
    entry of a delivered block list that covers the URL, else null.

    An entry covers its host and all subdomains and, if it has a path, only
    that path and what lies below it. User names and ports in URLs don't count.
    Equally long entries go by code point. A null URL, or one without ``://``,
    is not blocked.
    """
    keys = entry_keys(entries, entry)
    depth = keys.agg(F.max(F.expr("length(key) - length(replace(key, '/', ''))"))).first()[0] or 0
    address = col(url).cast("string")
    rows = pages.select(col(page_id).alias("page_id"), path(address).alias("path"),
                        F.regexp_replace(host(address), r"(?s)^.*@|:[0-9]*\z", "").alias("host"))
    keyed = rows.select("page_id", F.expr(f"""
        array_sort(flatten(transform(sequence(1, size(split(host, '[.]'))), d ->
            transform(sequence(1, 1 + least({depth}, length(path) - length(replace(path, '/', '')))), s ->
                concat(substring_index(host, '.', -d), substring_index(path, '/', s))))), {LONGEST_FIRST})""").alias("keys"))
    cascade = build_cascade(keys, keyed.select(F.explode("keys").alias("key")))

    def look_up(batches):
        for batch in batches:
            found = cascade.contains_lists(batch["hashes"])
            first = [own[hits.argmax()] if hits.any() else None for own, hits in zip(batch["keys"], found)]
            yield pd.DataFrame({"page_id": batch["page_id"], "blocked": [hits.any() for hits in found],
                                "blocked_by": pd.Series(first, batch.index, object)})

    schema = T.StructType([rows.schema["page_id"], T.StructField("blocked", T.BooleanType()),
                           T.StructField("blocked_by", T.StringType())])
    return keyed.withColumn("hashes", F.transform("keys", cascade.hash)).mapInPandas(look_up, schema)
