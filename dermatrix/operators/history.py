"""How the matrix came about: past cells and past columns.

At any time the matrix shows, per (imageId, dermId), the highest evaluation id
loaded so far. Rows are first reduced to one per (imageId, dermId) and load
time, with partial aggregation before the shuffle, so what a window orders is
bounded by the number of loads, also for an image that is read all the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermatrix.functions.columns import utc_day
from dermatrix.operators.attributes import attribute_values, branch_kind
from dermatrix.operators.cleaning import known_derm_evaluations
from dermatrix.operators.matrix import DIAGNOSIS_KIND, EVALUATION_ID_KIND
from dermatrix.operators.registry import assert_registry_usable
from dermatrix.sources.tables import Inputs


def shown_evaluations(evaluations: DataFrame, derms: DataFrame, loaded: Column) -> DataFrame:
    """Every evaluation the matrix ever showed, from when until when, in steps of loaded.

    Columns: imageId, dermId, derm, evaluationId, diagnosis, validFrom and
    validTo (null while shown). An evaluation loaded after, or in the same step
    as, a higher id of its image and derm was never shown.
    """
    pair = ["imageId", "dermId", "derm"]
    known = known_derm_evaluations(evaluations, derms)
    steps = known.groupBy(*pair, loaded.alias("validFrom")).agg(F.max(F.struct("id", "diagnosis")).alias("top"))
    by_time = Window.partitionBy(*pair).orderBy("validFrom")
    before = F.max("top.id").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    shown = steps.withColumn("before", before).where(F.col("before").isNull() | (F.col("top.id") > F.col("before")))
    return shown.select(
        *pair,
        F.col("top.id").alias("evaluationId"),
        F.col("top.diagnosis").alias("diagnosis"),
        "validFrom",
        F.lead("validFrom").over(by_time).alias("validTo"),
    )


def image_matrix_history(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Which evaluation filled each image and derm's cells, from when until when."""
    return shown_evaluations(evaluations, derms, F.col("loadedAt")).drop("derm")


def matrix_column_drift(inputs: Inputs) -> DataFrame:
    """The matrix columns that appeared or disappeared with each day's loads.

    Every shown evaluation puts its columns in use on the day it is loaded and
    takes them back on the day it is replaced. These steps are added up per
    column and day; a column changes when its running total leaves or reaches 0.
    """
    assert_registry_usable(inputs.derms)
    shown = shown_evaluations(inputs.evaluations, inputs.derms, utc_day("loadedAt"))
    attributes = attribute_values(inputs.clinical_characteristics, inputs.unfit_reasons).drop("value")
    on_branch = shown.join(attributes, "evaluationId").where(F.col("kind") == branch_kind())
    period = ["dermId", "derm", "validFrom", "validTo"]
    own = F.explode(F.array(F.lit(EVALUATION_ID_KIND), F.lit(DIAGNOSIS_KIND))).alias("kind")
    used = on_branch.select(*period, "kind", "attribute").unionByName(
        shown.select(*period, own, F.lit(None).cast("string").alias("attribute"))
    )
    step = F.explode(
        F.array(
            F.struct(F.col("validFrom").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("validTo").alias("day"), F.lit(-1).alias("change")),
        )
    ).alias("step")
    column = ["dermId", "derm", "kind", "attribute"]
    days = (
        used.select(*column, step)
        .where(F.col("step.day").isNotNull())
        .groupBy(*column, F.col("step.day").alias("day"))
        .agg(F.sum("step.change").alias("change"))
    )
    total = F.sum("change").over(Window.partitionBy(*column).orderBy("day"))
    changed = days.withColumn("after", total).withColumn("before", F.col("after") - F.col("change"))
    return changed.where((F.col("before") == 0) != (F.col("after") == 0)).select(
        "day",
        F.when(F.col("before") == 0, "appeared").otherwise("disappeared").alias("change"),
        F.concat("derm", F.lit("_"), F.coalesce("attribute", "kind")).alias("columnName"),
        "dermId",
        "kind",
        "attribute",
    )
