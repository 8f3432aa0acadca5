"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresignal.session import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """node and component, the smallest node it is connected with, for the nodes of `edges` (a, b).

    Alternates between tying every node's larger neighbours, and then its smaller ones, to the
    smallest of all, until every component is a star. A node's neighbours are never gathered:
    their minimum is found by partial sums, and joined back.
    """
    pairs = lambda a, b: edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = scratch.store(pairs("a", "b").where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, old = state, edges
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = scratch.store(down.where("a > b").distinct())
        scratch.drop(old)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
