"""How long images wait for their first diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code, utc_day
from dermatrix.operators.cleaning import known_derm_evaluations

HOUR = 3_600_000_000  # microseconds


def diagnosis_turnaround(images: DataFrame, evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per upload month, the share of images still undiagnosed after each hour of waiting.

    A Kaplan-Meier estimate: images that still wait count as at risk up to the latest
    load, so recent months don't look faster than they are. Columns: month (its first
    day), hour, atRisk, diagnosed, waiting; one row per hour at which an image was
    diagnosed. A diagnosis loaded before its image's upload time counts as no wait, and
    images without an upload time are left out.

    Images are reduced to counts per month and hour before the windows, which therefore
    hold at most one row for each hour of waiting.
    """
    coded = known_derm_evaluations(evaluations, derms).where(has_code("diagnosis"))
    first = coded.groupBy("imageId").agg(F.min(F.unix_micros("loadedAt")).alias("diagnosedAt"))
    last_load = evaluations.agg(F.max(F.unix_micros("loadedAt"))).first()[0]
    until = F.coalesce("diagnosedAt", F.lit(last_load).cast("long"))
    wait = F.greatest(F.lit(0).cast("long"), F.floor((until - F.unix_micros("uploadedAt")) / HOUR))
    hours = (
        images.where("uploadedAt IS NOT NULL")
        .select("imageId", "uploadedAt")
        .join(first, "imageId", "left")
        .groupBy(F.trunc(utc_day("uploadedAt"), "month").alias("month"), wait.alias("hour"))
        .agg(F.count(F.lit(1)).alias("images"), F.count("diagnosedAt").alias("diagnosed"))
    )
    by_month = Window.partitionBy("month")
    at_risk = hours.withColumn("atRisk", F.sum("images").over(by_month.orderBy(F.desc("hour")))).where("diagnosed > 0")
    still = F.product(1 - F.col("diagnosed") / F.col("atRisk")).over(by_month.orderBy("hour"))
    return at_risk.select("month", "hour", "atRisk", "diagnosed", still.alias("waiting"))
