"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm.scratch import stored


def _smallest_neighbours(both: DataFrame) -> DataFrame:
    return both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(u, v); component is the smallest node reachable.

    Each step points every node's larger neighbours, then its smaller ones, at
    its smallest neighbour, until only stars are left. The number of steps
    grows with the logarithm of the longest path. Links stay in tables; only
    their count and checksum reach the driver. Links to oneself and repeated
    links are allowed.
    """
    links = stored(spark, links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest_neighbours(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(spark, larger.filter("u <> v").distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = smaller.unionByName(least.select("u", F.col("m").alias("v")))
        links = stored(spark, smaller.distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
