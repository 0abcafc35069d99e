"""Reports on registered images: what still awaits a diagnosis, and which captures were unfit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code, is_nep, ratio, utc_day, utc_instant
from dermatrix.operators.characteristics import counted_unfit_reasons
from dermatrix.operators.cleaning import counted_evaluations


def reading_backlog(images: DataFrame, evaluations: DataFrame, derms: DataFrame, day: dt.date) -> DataFrame:
    """Registered images without a diagnosis at the end of a UTC day, and how long they have waited.

    Columns: imageId, bodySite, device, uploadedAt, evaluations, nep, daysWaiting.
    Uploads and evaluations after that day don't count; an image without an
    upload time does.
    """
    next_day = day + dt.timedelta(days=1)
    end = utc_instant(next_day.year, next_day.month, next_day.day)
    read = counted_evaluations(evaluations.where(F.col("loadedAt") < end), derms).groupBy("imageId").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(is_nep("diagnosis")).alias("nep"),
        F.count_if(has_code("diagnosis")).alias("coded"),
    )
    known = images.where(F.col("uploadedAt").isNull() | (F.col("uploadedAt") < end))
    waiting = known.join(read, "imageId", "left").where(F.coalesce("coded", F.lit(0)) == 0)
    return waiting.select(
        "imageId",
        "bodySite",
        "device",
        "uploadedAt",
        F.coalesce("evaluations", F.lit(0)).alias("evaluations"),
        F.coalesce("nep", F.lit(0)).alias("nep"),
        F.date_diff(F.lit(day), utc_day("uploadedAt")).alias("daysWaiting"),
    )


def capture_quality_report(images: DataFrame, evaluations: DataFrame, derms: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """Per capture device and body site: counted evaluations, the share found unfit, and why.

    Body sites are compared in lower case without surrounding spaces. Columns:
    device, bodySite, images, evaluations, nep, nepShare, reasons (most frequent
    first). Counts are reduced to one row per image, and per image and reason,
    before they meet the images table, in one join.
    """
    totals = counted_evaluations(evaluations, derms).groupBy("imageId").agg(
        F.lit(None).cast("string").alias("reason"), F.count(F.lit(1)).alias("evaluations"), F.count_if(is_nep("diagnosis")).alias("nep")
    )
    reasons = counted_unfit_reasons(evaluations, derms, unfit_reasons).groupBy("imageId", F.col("attribute").alias("reason")).agg(
        F.count(F.lit(1)).alias("evaluations"), F.lit(0).cast("long").alias("nep")
    )
    site = F.nullif(F.trim(F.lower("bodySite")), F.lit(""))
    places = images.select("imageId", "device", site.alias("bodySite"))
    counts = totals.unionByName(reasons).join(places, "imageId", "left").groupBy("device", "bodySite", "reason").agg(
        F.count(F.lit(1)).alias("images"), F.sum("evaluations").alias("evaluations"), F.sum("nep").alias("nep")
    )
    is_total = F.col("reason").isNull()
    ranked = F.sort_array(F.collect_list(F.when(~is_total, F.struct((-F.col("evaluations")).alias("rank"), "reason", "evaluations"))))
    return (
        counts.groupBy("device", "bodySite")
        .agg(*[F.sum(F.when(is_total, F.col(c))).alias(c) for c in ("images", "evaluations", "nep")], ranked.alias("ranked"))
        .select(
            "device", "bodySite", "images", "evaluations", "nep",
            ratio(F.col("nep"), F.col("evaluations")).alias("nepShare"),
            F.transform("ranked", lambda r: F.struct(r["reason"].alias("reason"), r["evaluations"].alias("evaluations"))).alias("reasons"),
        )
    )
