"""Sketch-based estimates for very large evaluation tables.

HyperLogLog++ and the quantile summary behind ``percentile_approx`` are
mergeable sketches: each executor builds partial sketches and only those
small buffers cross the shuffle, whatever the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermatrix.operators.cleaning import derm_names, distinct_evaluations

# Relative standard deviation of the distinct-count sketch. 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_images_by_derm(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per known derm: images, an HLL++ estimate of its distinct imageIds."""
    ev = evaluations.select("dermId", "imageId").join(derm_names(derms).select("dermId"), "dermId", "left_semi")
    return ev.groupBy("dermId").agg(F.approx_count_distinct("imageId", rsd=DISTINCT_RSD).alias("images"))


def approx_load_delay_quantiles(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per known derm: n, and p50/p90/p99 of loadedAt - createdAt in seconds."""
    ev = (
        distinct_evaluations(evaluations)
        .where(F.col("createdAt").isNotNull())
        .join(derm_names(derms).select("dermId"), "dermId", "left_semi")
        .select("dermId", ((F.unix_micros("loadedAt") - F.unix_micros("createdAt")) / F.lit(1_000_000.0)).alias("delay"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return ev.groupBy("dermId").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "dermId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def top_diagnoses(evaluations: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent diagnosis texts: rank, diagnosis, evaluations.

    Copies are removed by id, then counts per text aggregate partially on
    every executor; only one row per distinct text reaches the final
    top-k, which Spark runs as a bounded TakeOrderedAndProject.
    """
    counts = (
        evaluations.select("id", "diagnosis")
        .distinct()
        .where(F.col("diagnosis").isNotNull())
        .groupBy("diagnosis")
        .agg(F.count(F.lit(1)).alias("evaluations"))
    )
    top = counts.orderBy(F.col("evaluations").desc(), F.col("diagnosis").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("evaluations").desc(), F.col("diagnosis").asc())).cast("int")
    )
    return ranked.select("rank", "diagnosis", "evaluations")
