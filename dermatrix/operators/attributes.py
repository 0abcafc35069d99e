"""Child rows of an evaluation: clinical characteristics and unfit reasons.

Characteristics belong to diagnosed evaluations (diagnosis not exactly
'NEP', null included) and carry a true/false mark. Unfit reasons belong to
'NEP' evaluations; the row itself is the fact. Both are keyed by an attribute
name, the lower-cased raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import attribute_name, is_nep
from dermatrix.schemas import CHARACTERISTIC_KIND, UNFIT_REASON_KIND


def characteristic_rows(clinical_characteristics: DataFrame) -> DataFrame:
    """(evaluationId, kind, attribute, value) for every characteristic row, repeats kept."""
    return clinical_characteristics.select(
        "evaluationId",
        F.lit(CHARACTERISTIC_KIND).alias("kind"),
        attribute_name("name").alias("attribute"),
        F.col("selected").alias("value"),
    )


def unfit_reason_rows(unfit_reasons: DataFrame) -> DataFrame:
    """(evaluationId, kind, attribute, value=true) for every unfit reason row, repeats kept."""
    return unfit_reasons.select(
        "evaluationId",
        F.lit(UNFIT_REASON_KIND).alias("kind"),
        attribute_name("unfitReason").alias("attribute"),
        F.lit(True).alias("value"),
    )


def attribute_values(clinical_characteristics: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """One row per (evaluationId, kind, attribute) with its resolved value.

    A characteristic is true if any of its rows says true, else false if any
    says false, else null: exactly ``max`` over booleans, which skips nulls.
    A reason is always true. Rows are hash-partitioned by evaluationId first
    (repeats are rare, so a map-side combine would save little): the
    aggregation and a following join on the evaluation id then reuse that
    one shuffle.
    """
    rows = characteristic_rows(clinical_characteristics).unionByName(unfit_reason_rows(unfit_reasons))
    return rows.repartition("evaluationId").groupBy("evaluationId", "kind", "attribute").agg(
        F.max("value").alias("value")
    )


def branch_kind(diagnosis: str = "diagnosis"):
    """The kind of child row an evaluation may carry: reasons for 'NEP', characteristics otherwise."""
    return F.when(is_nep(diagnosis), F.lit(UNFIT_REASON_KIND)).otherwise(F.lit(CHARACTERISTIC_KIND))


def attach_attributes(evaluations: DataFrame, attributes: DataFrame, how: str = "left") -> DataFrame:
    """Join evaluations (with id and diagnosis) to their attributes on the right branch.

    Both equalities, the evaluation id and the branch kind, become join keys.
    The matrix itself joins on the id alone and picks the branch afterwards
    (see ``matrix.evaluation_rows``), which keeps the id partitioning.
    """
    attrs = attributes.withColumnRenamed("kind", "_kind")
    cond = (F.col("id") == F.col("evaluationId")) & (F.col("_kind") == branch_kind())
    joined = evaluations.join(attrs, cond, how)
    return joined.drop("evaluationId").withColumnRenamed("_kind", "kind")


def evaluation_characteristics(evaluations: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Diagnosed evaluations in long form with their distinct characteristic marks.

    Evaluations count once per distinct row; marks once per distinct
    (evaluationId, attribute, selected). An attribute marked both true and
    false gives two rows; an evaluation with no mark gives one row of nulls.
    """
    ev = evaluations.select("id", "imageId", "dermId", "diagnosis").distinct().where(~is_nep("diagnosis"))
    marks = clinical_characteristics.select(
        "evaluationId", attribute_name("name").alias("attribute"), "selected"
    ).distinct()
    joined = ev.join(marks, ev["id"] == marks["evaluationId"], "left")
    return joined.select("id", "imageId", "dermId", "diagnosis", "attribute", "selected")


def evaluation_unfit_reasons(evaluations: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """'NEP' evaluations in long form with their distinct lower-cased reasons."""
    ev = evaluations.select("id", "imageId", "dermId", "diagnosis").distinct().where(is_nep("diagnosis"))
    reasons = unfit_reasons.select("evaluationId", attribute_name("unfitReason").alias("attribute")).distinct()
    joined = ev.join(reasons, ev["id"] == reasons["evaluationId"], "left")
    return joined.select("id", "imageId", "dermId", "attribute")
