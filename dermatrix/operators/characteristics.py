"""Reports on characteristic marks and unfit reasons of counted evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code, is_nep, ratio
from dermatrix.operators.attributes import characteristic_rows, unfit_reason_rows
from dermatrix.operators.cleaning import counted_evaluations
from dermatrix.operators.joins import dealt_by


def _resolved(rows: DataFrame) -> DataFrame:
    """One value per (evaluationId, attribute): max over booleans, nulls skipped.

    Partitioned by evaluationId first, so the join on the evaluation id that
    follows reuses this shuffle.
    """
    return dealt_by("evaluationId", rows)[0].groupBy("evaluationId", "attribute").agg(F.max("value").alias("value"))


def counted_characteristics(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Counted diagnosed evaluations with each resolved characteristic.

    Columns: imageId, dermId, derm, id, diagnosis, attribute, value. Only
    evaluations carrying the attribute appear. Both sides are restricted to
    the characteristic branch before the join, which is on the id alone.
    """
    counted = counted_evaluations(evaluations, derms).where(~is_nep("diagnosis"))
    attrs = _resolved(characteristic_rows(clinical_characteristics))
    return counted.join(attrs, counted["id"] == attrs["evaluationId"], "inner").select(
        "imageId", "dermId", "derm", "id", "diagnosis", "attribute", "value"
    )


def counted_unfit_reasons(evaluations: DataFrame, derms: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """Counted 'NEP' evaluations with each distinct lower-cased reason."""
    counted = counted_evaluations(evaluations, derms).where(is_nep("diagnosis"))
    attrs = _resolved(unfit_reason_rows(unfit_reasons))
    return counted.join(attrs, counted["id"] == attrs["evaluationId"], "inner").select(
        "imageId", "dermId", "derm", "id", "attribute"
    )


def _mark_counts():
    return [
        F.count_if(F.col("value")).alias("present"),
        F.count_if(~F.col("value")).alias("absent"),
        F.count_if(F.col("value").isNull()).alias("unknown"),
    ]


def characteristic_prevalence_by_diagnosis(
    evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame
) -> DataFrame:
    """Per (diagnosis, attribute): present, absent, unknown and presentShare."""
    marks = counted_characteristics(evaluations, derms, clinical_characteristics).where(has_code("diagnosis"))
    grouped = marks.groupBy("diagnosis", "attribute").agg(*_mark_counts())
    return grouped.withColumn("presentShare", ratio(F.col("present"), F.col("present") + F.col("absent")))


def characteristic_selection_rate_by_derm(
    evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame
) -> DataFrame:
    """Per (dermId, attribute): present, absent, unknown, rate, and peerRate over all other derms."""
    marks = counted_characteristics(evaluations, derms, clinical_characteristics)
    per_derm = marks.groupBy("dermId", "attribute").agg(*_mark_counts())
    # One row per attribute; adaptive execution broadcasts it from its measured size.
    totals = per_derm.groupBy("attribute").agg(F.sum("present").alias("allPresent"), F.sum("absent").alias("allAbsent"))
    joined = per_derm.join(totals, "attribute", "inner")
    peer_present = F.col("allPresent") - F.col("present")
    peer_absent = F.col("allAbsent") - F.col("absent")
    return joined.select(
        "dermId",
        "attribute",
        "present",
        "absent",
        "unknown",
        ratio(F.col("present"), F.col("present") + F.col("absent")).alias("rate"),
        ratio(peer_present, peer_present + peer_absent).alias("peerRate"),
    )


def unfit_reason_counts_by_derm(evaluations: DataFrame, derms: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """Per (dermId, attribute) on counted 'NEP' evaluations: evaluations, nepEvaluations, share."""
    counted = counted_evaluations(evaluations, derms)
    nep_totals = counted.where(is_nep("diagnosis")).groupBy("dermId").agg(F.count(F.lit(1)).alias("nepEvaluations"))
    reasons = counted_unfit_reasons(evaluations, derms, unfit_reasons)
    per_reason = reasons.groupBy("dermId", "attribute").agg(F.count(F.lit(1)).alias("evaluations"))
    joined = per_reason.join(nep_totals, "dermId", "inner")
    return joined.select(
        "dermId", "attribute", "evaluations", "nepEvaluations", ratio(F.col("evaluations"), F.col("nepEvaluations")).alias("share")
    )
