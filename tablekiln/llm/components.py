"""Connected components of a link table, by contracting it round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekiln.core import checkpoint_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component
    is the smallest node reachable.

    In each round every node joins its smallest neighbour and the links are
    rewritten between the joined nodes, so their number falls quickly also for
    long chains and for one node with very many links. Both tables stay
    distributed and are checkpointed each round.
    """
    links = checkpoint_table(links.where("a <> b").select("a", "b").distinct())
    members = links.select(F.col("a").alias("node")).union(links.select("b")).distinct() \
        .select("node", F.col("node").alias("component"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = checkpoint_table(both.groupBy("a").agg(F.min("b").alias("m"))
                                  .select(F.col("a").alias("node"), F.least("a", "m").alias("head")))
        members = checkpoint_table(
            members.join(joined.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("head", "component").alias("component")))
        links = checkpoint_table(
            links.join(joined.toDF("a", "head_a"), "a").join(joined.toDF("b", "head_b"), "b")
            .where("head_a <> head_b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
            .distinct())
    return members
