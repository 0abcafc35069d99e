"""Checks on the derm registry, whose names become matrix column prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import needs_quoting


class RegistryError(ValueError):
    """The derm registry cannot name matrix columns unambiguously."""


def derm_registry_check(derms: DataFrame) -> DataFrame:
    """One row per problem: repeated_id, name_clash (equal ignoring case) or null_name.

    Columns: problem, value, rows. An empty result means the registry is usable.
    """
    repeated = (
        derms.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("repeated_id").alias("problem"), F.col("id").alias("value"), "rows")
    )
    clashes = (
        derms.where(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("name_clash").alias("problem"), "value", "rows")
    )
    null_names = (
        derms.where(F.col("name").isNull())
        .groupBy(F.col("id").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("null_name").alias("problem"), "value", "rows")
    )
    return repeated.unionByName(clashes).unionByName(null_names)


def assert_registry_usable(derms: DataFrame) -> None:
    """Raise RegistryError when derm_registry_check finds a problem."""
    problems = derm_registry_check(derms).collect()
    if problems:
        listed = ", ".join(f"{r['problem']}={r['value']!r} ({r['rows']} rows)" for r in problems)
        raise RegistryError(f"derm registry cannot name matrix columns: {listed}")


def derm_name_columns(derms: DataFrame) -> DataFrame:
    """Column prefixes derived from each derm's name, exactly as stored."""
    return derms.select(
        F.col("id").alias("dermId"),
        "name",
        F.concat(F.col("name"), F.lit("_evaluationId")).alias("evaluationIdColumn"),
        F.concat(F.col("name"), F.lit("_diagnosis")).alias("diagnosisColumn"),
        needs_quoting(F.col("name")).alias("needsQuoting"),
    )
