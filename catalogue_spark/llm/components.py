"""Connected components of a link table, by alternating star operations.

Each round links every node to the smallest id in its neighbourhood, first towards its larger
neighbours, then towards its smaller ones, until every component is one star around its
smallest id. Minima are combined before they are shuffled, and links meet them in a join that
Spark can split, so a node with very many links is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogue_spark.session import cut_lineage


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links ``(a, b)``, ``a > b``, after one star operation."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = both.filter("b > a") if larger else both
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that reaches a smaller one over ``links`` (``a, b``)."""
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = state(links)
    while before[0]:
        links = cut_lineage(_stars(_stars(links, True), False))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
