"""Nearest vectors by inner product, with a forest of random-projection trees.

The vectors are dealt over blocks of bounded size and every block grows its
own forest. A tree splits a block again and again at the median of a random
direction. A query visits the leaves of all trees in the order of one shared
priority queue, closest splitting planes first, until it has seen a set share
of the block. The leaves' vectors are then ranked exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekiln.core import checkpoint_table, col

TREES, LEAF = 16, 32
LEAVES = 64
SHARE = 0.75
BATCH = 256
# At most this many scores are held at once, so a larger block takes fewer queries at a time.
SCORES = 1 << 23


class Forest:
    """Random-projection trees over the rows of a matrix.

    A leaf holds at most ``leaf`` rows. By default leaves grow with the
    matrix, to about ``LEAVES`` a tree, so that a query opens no more of them
    in a large one.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, leaf: int | None = None, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.size = len(vectors)
        leaf = leaf or max(LEAF, math.ceil(self.size / LEAVES))
        self.planes: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.sides: list[tuple[int, int]] = []
        self.leaves: list[np.ndarray] = []

        def grow(rows: np.ndarray) -> int:
            """Nodes count up from 0, leaves down from -1."""
            if len(rows) <= leaf:
                self.leaves.append(rows)
                return -len(self.leaves)
            plane = rng.standard_normal(vectors.shape[1])
            along = vectors[rows] @ plane
            order = np.argsort(along, kind="stable")
            middle = len(rows) // 2
            node = len(self.planes)
            self.planes.append(plane / np.linalg.norm(plane))
            self.cuts.append(float(along[order[middle]] / np.linalg.norm(plane)))
            self.sides.append((0, 0))
            self.sides[node] = grow(rows[order[:middle]]), grow(rows[order[middle:]])
            return node

        self.roots = [grow(np.arange(len(vectors))) for _ in range(trees)]

    def visit(self, queries: np.ndarray, share: float) -> list[list[int]]:
        """For each query, the leaves it visits: nearest planes first, over all trees at once."""
        if not self.planes:
            return [[-r - 1 for r in self.roots[:1]]] * len(queries)
        margins = queries @ np.stack(self.planes).T - np.array(self.cuts)
        wanted = share * self.size
        out = []
        for row in margins.tolist():
            queue = [(0.0, root) for root in self.roots]
            seen = np.zeros(self.size, bool)
            found: list[int] = []
            count = 0
            while queue and count < wanted:
                distance, node = heapq.heappop(queue)
                while node >= 0:
                    margin = row[node]
                    low, high = self.sides[node]
                    near, far = (high, low) if margin >= 0 else (low, high)
                    heapq.heappush(queue, (max(distance, abs(margin)), far))
                    node = near
                rows = self.leaves[-node - 1]
                count += len(rows) - int(seen[rows].sum())
                seen[rows] = True
                found.append(-node - 1)
            out.append(found)
        return out


def search_block(ids: np.ndarray, vectors: np.ndarray, forest: Forest, query_ids: np.ndarray,
                 queries: np.ndarray, k: int, share: float) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors among the leaves it visits, without itself."""
    scores = np.full((len(queries), len(ids)), -np.inf)
    callers: dict[int, list[int]] = {}
    for q, leaves in enumerate(forest.visit(queries, share)):
        for leaf in leaves:
            callers.setdefault(leaf, []).append(q)
    for leaf, who in callers.items():
        rows = forest.leaves[leaf]
        scores[np.ix_(who, rows)] = queries[who] @ vectors[rows].T
    scores[query_ids[:, None] == ids] = -np.inf
    keep = min(k, len(ids))
    edge = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep, None]
    # A little slack keeps ties, which matrix products may round apart.
    q, row = np.nonzero((scores >= edge - 1e-12 * np.abs(np.where(np.isfinite(edge), edge, 0))) & np.isfinite(scores))
    exact = (queries[q] * vectors[row]).sum(axis=1)
    out = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[row], "score": exact})
    return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE, vec_id: str = "vec_id",
            vector: str = "embedding", block: int | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``table`` for each row of ``queries``.

    Nearness is the inner product in double precision; equal ones go to the
    smaller id. A query never finds its own id. Vectors that are null, all
    zero, or hold a null or non-finite component take no part, nor do rows
    without an id; a repeated id counts once. Fewer candidates give fewer rows.
    All vectors must have the same length.

    ``share`` of each block is ranked exactly; more finds more of the true
    neighbours. ``block`` is the number of vectors per block, by default one
    that grows with the square root of the table.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(col(vec_id).cast("long").alias("vec_id"), col(vector).cast("array<double>").alias("v")).where(
            "vec_id is not null and v is not null and exists(v, x -> x <> 0) and "
            "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    copies = Window.partitionBy("v").orderBy("vec_id")
    rows = checkpoint_table(usable(table).dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(copies))
                            .where(F.col("copy") <= k + 1).drop("copy"))
    count = rows.count()
    blocks = math.ceil(count / block) if block else math.ceil(math.sqrt(count / 1000))
    blocks = max(1, blocks)
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                        F.lit(False).alias("is_query"), "vec_id", "v")
    asked = usable(queries).dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "vec_id", "v")

    def run(batches):
        at, parts, ids, vectors, forest = None, [], None, None, None
        for batch in batches:
            for number, part in batch.groupby("block", sort=True):
                if number != at:
                    at, parts, forest = number, [], None
                own = part[~part["is_query"]]
                if len(own):
                    parts.append(own)
                asking = part[part["is_query"]]
                if not len(asking) or not parts:
                    continue
                if forest is None:
                    ids = np.concatenate([p["vec_id"].to_numpy() for p in parts])
                    vectors = np.stack([v for p in parts for v in p["v"]])
                    forest = Forest(vectors)
                step = max(1, min(BATCH, SCORES // len(ids)))
                for start in range(0, len(asking), step):
                    cut = asking.iloc[start:start + step]
                    yield search_block(ids, vectors, forest, cut["vec_id"].to_numpy(), np.stack(cut["v"].to_list()),
                                       k, share)

    found = dealt.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "is_query", "vec_id") \
        .mapInPandas(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
