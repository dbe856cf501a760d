"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another.

    ``component`` is the smallest node reachable.  Each turn points every
    neighbour of a node at the smallest one among them, first over larger and
    then over smaller neighbours, until links no longer change.  Only minima
    are aggregated, so a node with very many links never gathers them.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(least, F.col("u") == F.col("w"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least.withColumnRenamed("u", "w"), F.col("u") == F.col("w"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v")
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
    return (edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
            .union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
