"""Activity and agreement summaries per derm, per image and per diagnosis.

Counting rules: whole repeated rows count once; where a report speaks of
counted evaluations, only the highest id per (imageId, dermId) of a known derm
counts (see ``cleaning.counted_evaluations``). Hot keys (one derm with a
tenth of all rows, one image read by every derm) are absorbed by partial
aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code, is_nep, ratio, utc_day
from dermatrix.operators.cleaning import (
    counted_evaluations,
    derm_names,
    distinct_evaluations,
    known_derm_evaluations,
)
from dermatrix.session import ensure_checkpoint_dir


def derm_daily_workload(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per (dermId, UTC day of createdAt): evaluations, images, nep."""
    ev = known_derm_evaluations(distinct_evaluations(evaluations), derms).where(F.col("createdAt").isNotNull())
    return ev.groupBy("dermId", utc_day("createdAt").alias("day")).agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.countDistinct("imageId").alias("images"),
        F.count_if(is_nep("diagnosis")).alias("nep"),
    )


def derm_evaluation_summary(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per registry row: evaluations, images, nep, nepShare, firstAt, lastAt (zeros when idle)."""
    ev = distinct_evaluations(evaluations).join(derm_names(derms).select("dermId"), "dermId", "left_semi")
    stats = ev.groupBy("dermId").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.countDistinct("imageId").alias("images"),
        F.count_if(is_nep("diagnosis")).alias("nep"),
        F.min("createdAt").alias("firstAt"),
        F.max("createdAt").alias("lastAt"),
    )
    registry = derms.select(F.col("id").alias("dermId"), "name")
    joined = registry.join(stats, "dermId", "left")
    evaluations_col = F.coalesce("evaluations", F.lit(0)).cast("long")
    return joined.select(
        "dermId",
        "name",
        evaluations_col.alias("evaluations"),
        F.coalesce("images", F.lit(0)).cast("long").alias("images"),
        F.coalesce("nep", F.lit(0)).cast("long").alias("nep"),
        ratio(F.coalesce("nep", F.lit(0)), evaluations_col).alias("nepShare"),
        "firstAt",
        "lastAt",
    )


def image_evaluation_summary(evaluations: DataFrame) -> DataFrame:
    """Per image: evaluations, dermIds, nep, nullDiagnoses, firstCreatedAt, lastLoadedAt."""
    return distinct_evaluations(evaluations).groupBy("imageId").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.countDistinct("dermId").alias("dermIds"),
        F.count_if(is_nep("diagnosis")).alias("nep"),
        F.count_if(F.col("diagnosis").isNull()).alias("nullDiagnoses"),
        F.min("createdAt").alias("firstCreatedAt"),
        F.max("loadedAt").alias("lastLoadedAt"),
    )


def image_first_evaluation(evaluations: DataFrame) -> DataFrame:
    """Per image, the evaluation with the least createdAt (ties to the smallest id)."""
    first = F.min(F.struct("createdAt", "id", "dermId", "diagnosis")).alias("first")
    return (
        evaluations.where(F.col("createdAt").isNotNull())
        .groupBy("imageId")
        .agg(first)
        .select(
            "imageId",
            F.col("first.id").alias("id"),
            F.col("first.dermId").alias("dermId"),
            F.col("first.diagnosis").alias("diagnosis"),
            F.col("first.createdAt").alias("createdAt"),
        )
    )


def with_share(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add count / total over all rows of a small aggregated frame.

    The frame is checkpointed and its total read once as a scalar, instead
    of a window over one partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    total = df.agg(F.sum(count_col)).first()[0] or 0
    share = F.col(count_col).cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return df.withColumn(share_col, share)


def diagnosis_distribution(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per diagnosis text (null its own row) over counted evaluations: evaluations, images, derms, share."""
    counted = counted_evaluations(evaluations, derms)
    grouped = counted.groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.countDistinct("imageId").alias("images"),
        F.countDistinct("dermId").alias("derms"),
    )
    return with_share(grouped, "evaluations", "share")


def evaluator_count_histogram(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Images by how many different known derms evaluated them: derms (k), images."""
    known = derm_names(derms).select("dermId", F.lit(True).alias("known"))
    per_image = (
        evaluations.select("imageId", "dermId")
        .join(known, "dermId", "left")
        .groupBy("imageId")
        .agg(F.countDistinct(F.when(F.col("known"), F.col("dermId"))).alias("k"))
    )
    return per_image.groupBy(F.col("k").alias("derms")).agg(F.count(F.lit(1)).alias("images"))


def images_missing_derms(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Images evaluated by fewer than all active derms: imageId, evaluators, missing."""
    known = derm_names(derms).select("dermId", F.lit(True).alias("known"))
    pairs = evaluations.select("imageId", "dermId").join(known, "dermId", "left")
    active = pairs.where(F.col("known")).select("dermId").distinct().count()
    per_image = pairs.groupBy("imageId").agg(
        F.countDistinct(F.when(F.col("known"), F.col("dermId"))).alias("evaluators")
    )
    return per_image.where(F.col("evaluators") < F.lit(active)).select(
        "imageId", "evaluators", (F.lit(active) - F.col("evaluators")).cast("long").alias("missing")
    )


def image_consensus_diagnosis(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per image: raters, nep, diagnosed, consensus (most given code, ties to smallest), support, unanimous."""
    counted = counted_evaluations(evaluations, derms)
    per_code = counted.groupBy("imageId", "diagnosis").agg(F.count(F.lit(1)).alias("n"))
    coded = has_code("diagnosis")
    per_image = per_code.groupBy("imageId").agg(
        F.sum("n").alias("raters"),
        F.sum(F.when(is_nep("diagnosis"), F.col("n")).otherwise(0)).alias("nep"),
        F.sum(F.when(coded, F.col("n")).otherwise(0)).alias("diagnosed"),
        F.min(F.when(coded, F.struct((-F.col("n")).alias("negN"), F.col("diagnosis").alias("code")))).alias("best"),
    )
    support = F.coalesce(-F.col("best.negN"), F.lit(0)).cast("long")
    return per_image.select(
        "imageId",
        F.col("raters").cast("long").alias("raters"),
        F.col("nep").cast("long").alias("nep"),
        F.col("diagnosed").cast("long").alias("diagnosed"),
        F.col("best.code").alias("consensus"),
        support.alias("support"),
        ((F.col("diagnosed") >= 1) & (support == F.col("diagnosed"))).alias("unanimous"),
    )


def conflicting_diagnosis_images(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Images whose counted coded evaluations carry two or more diagnosis texts."""
    counted = counted_evaluations(evaluations, derms).where(has_code("diagnosis"))
    per_image = counted.groupBy("imageId").agg(
        F.array_sort(F.collect_set("diagnosis")).alias("diagnoses"),
        F.array_sort(F.collect_set("dermId")).alias("derms"),
    )
    return per_image.where(F.size("diagnoses") >= 2)
