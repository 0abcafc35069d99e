"""Data-quality reports over the typed tables.

Each report is one or two aggregations with map-side partial aggregation;
none brings rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import attribute_name, is_nep
from dermatrix.operators.attributes import characteristic_rows, unfit_reason_rows
from dermatrix.operators.cleaning import derm_names, distinct_evaluations
from dermatrix.operators.joins import dealt_by
from dermatrix.schemas import CHARACTERISTIC_KIND, TABLE_RECORDS, UNFIT_REASON_KIND, non_null_columns
from dermatrix.sources.tables import Inputs


class NullCheckError(ValueError):
    """A column the record declares non-null holds nulls."""


def not_null_check(inputs: Inputs) -> DataFrame:
    """Per declared non-null column: tableName, columnName, totalRows, nullRows, passed.

    One scan per table computes all of its counts at once.
    """
    parts = []
    for table, record in TABLE_RECORDS.items():
        df = getattr(inputs, table)
        cols = non_null_columns(record)
        counts = df.agg(
            F.count(F.lit(1)).alias("totalRows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
        )
        stacked = counts.select(
            "totalRows",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("columnName"), F.col(f"null_{c}").alias("nullRows")) for c in cols])
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("tableName"),
                F.col("c.columnName").alias("columnName"),
                "totalRows",
                F.col("c.nullRows").alias("nullRows"),
                (F.col("c.nullRows") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assert_not_null(inputs: Inputs) -> None:
    """Fail when a declared non-null column holds a null."""
    failed = not_null_check(inputs).where(~F.col("passed")).collect()
    if failed:
        listed = ", ".join(f"{r['tableName']}.{r['columnName']} ({r['nullRows']} nulls)" for r in failed)
        raise NullCheckError(f"declared non-null columns hold nulls: {listed}")


def orphan_child_rows(inputs: Inputs) -> DataFrame:
    """Child rows whose evaluationId matches no evaluation: kind, evaluationId, rows.

    Only orphans are counted: the join comes first, so that no task has to hold
    the ids of all child rows or evaluations of its partition.
    """
    ids = inputs.evaluations.select(F.col("id").alias("evaluationId"))
    children = inputs.clinical_characteristics.select("evaluationId", F.lit(CHARACTERISTIC_KIND).alias("kind")).unionByName(
        inputs.unfit_reasons.select("evaluationId", F.lit(UNFIT_REASON_KIND).alias("kind"))
    )
    children, ids = dealt_by("evaluationId", children, ids)
    orphans = children.join(ids.hint("merge"), "evaluationId", "left_anti")
    return orphans.groupBy("kind", "evaluationId").agg(F.count(F.lit(1)).alias("rows"))


def misplaced_child_rows(inputs: Inputs) -> DataFrame:
    """Characteristics on 'NEP' evaluations and reasons on diagnosed ones.

    Columns: kind, evaluationId, attribute, diagnosis, rows. Only misplaced rows
    are counted, after the join.
    """
    children = characteristic_rows(inputs.clinical_characteristics).unionByName(unfit_reason_rows(inputs.unfit_reasons))
    ev = inputs.evaluations.select(F.col("id").alias("evaluationId"), "diagnosis")
    children, ev = dealt_by("evaluationId", children.drop("value"), ev)
    joined = children.join(ev.distinct().hint("merge"), "evaluationId", "inner")
    wrong = F.when(F.col("kind") == CHARACTERISTIC_KIND, is_nep("diagnosis")).otherwise(~is_nep("diagnosis"))
    return joined.where(wrong).groupBy("kind", "evaluationId", "attribute", "diagnosis").agg(F.count(F.lit(1)).alias("rows"))


def unknown_derm_evaluations(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Evaluations whose dermId matches no registry id, grouped by the raw dermId.

    Columns: dermId, evaluations, images, trimmedLowerMatch.
    """
    names = derm_names(derms)
    unknown = evaluations.join(names, "dermId", "left_anti")
    grouped = unknown.groupBy("dermId").agg(
        F.countDistinct("id").alias("evaluations"), F.countDistinct("imageId").alias("images")
    )
    repaired = names.select(F.col("dermId").alias("repairedId"), F.lit(True).alias("trimmedLowerMatch"))
    return (
        grouped.join(repaired, F.lower(F.trim(grouped["dermId"])) == F.col("repairedId"), "left")
        .select("dermId", "evaluations", "images", F.coalesce("trimmedLowerMatch", F.lit(False)).alias("trimmedLowerMatch"))
    )


def repeated_image_derm_pairs(evaluations: DataFrame) -> DataFrame:
    """(imageId, dermId) pairs with two or more distinct evaluation ids, and which one is kept.

    Columns: imageId, dermId, evaluations, keptId, droppedIds, diagnosesDiffer.
    """
    distinct = evaluations.select("imageId", "dermId", "id", "diagnosis").distinct()
    grouped = distinct.groupBy("imageId", "dermId").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.max("id").alias("keptId"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.countDistinct("diagnosis").alias("codes"),
        F.max(F.col("diagnosis").isNull().cast("int")).alias("hasNull"),
    )
    return grouped.where(F.col("evaluations") >= 2).select(
        "imageId",
        "dermId",
        "evaluations",
        "keptId",
        F.filter("ids", lambda x: x != F.col("keptId")).alias("droppedIds"),
        ((F.col("codes") + F.col("hasNull")) >= 2).alias("diagnosesDiffer"),
    )


def conflicting_characteristic_marks(clinical_characteristics: DataFrame) -> DataFrame:
    """(evaluationId, attribute) marked both true and false, with row counts and spellings."""
    grouped = clinical_characteristics.groupBy("evaluationId", attribute_name("name").alias("attribute")).agg(
        F.count_if(F.col("selected")).alias("trueRows"),
        F.count_if(~F.col("selected")).alias("falseRows"),
        F.count_if(F.col("selected").isNull()).alias("nullRows"),
        F.array_sort(F.collect_set("name")).alias("spellings"),
    )
    return grouped.where((F.col("trueRows") > 0) & (F.col("falseRows") > 0))


def repeated_rows_report(inputs: Inputs) -> DataFrame:
    """Per typed table: totalRows, distinctRows, surplusRows, repeatedGroups."""
    parts = []
    for table in TABLE_RECORDS:
        df = getattr(inputs, table)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("totalRows"),
                F.count(F.lit(1)).alias("distinctRows"),
                F.count_if(F.col("n") > 1).alias("repeatedGroups"),
            ).select(
                F.lit(table).alias("tableName"),
                "totalRows",
                "distinctRows",
                (F.col("totalRows") - F.col("distinctRows")).alias("surplusRows"),
                "repeatedGroups",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_evaluations(evaluations: DataFrame, min_delay_seconds: int = 86_400) -> DataFrame:
    """Distinct evaluations loaded more than min_delay_seconds after they were made."""
    delay_us = F.unix_micros("loadedAt") - F.unix_micros("createdAt")
    ev = distinct_evaluations(evaluations)
    return ev.where(F.col("createdAt").isNotNull() & (delay_us > F.lit(min_delay_seconds * 1_000_000))).select(
        "id", "dermId", "createdAt", "loadedAt", (delay_us / F.lit(3_600_000_000.0)).alias("delayHours")
    )


# A plain diagnosis code: one upper-case letter, two digits, optionally a dot and digits.
CODE_PATTERN = r"^[A-Z][0-9]{2}(\.[0-9]+)?$"
# Free text above this many characters is classed as a long note.
LONG_TEXT_CHARS = 20
EXAMPLES_PER_ISSUE = 3


def diagnosis_issue(diagnosis: str = "diagnosis"):
    """Issue class of a diagnosis value, null for a plain code or exactly 'NEP'."""
    d = F.col(diagnosis)
    return (
        F.when(d.isNull(), F.lit("null"))
        .when(is_nep(d) | d.rlike(CODE_PATTERN), F.lit(None))
        .when(d.rlike(r"^\s*$"), F.lit("empty"))
        .when(F.upper(F.trim(d)) == "NEP", F.lit("nep_variant"))
        .when(F.length(d) > LONG_TEXT_CHARS, F.lit("long_text"))
        .otherwise(F.lit("other"))
    )


def diagnosis_value_issues(evaluations: DataFrame) -> DataFrame:
    """Issue classes of diagnosis values: issue, evaluations, examples (up to three).

    Examples are the shortest distinct values, ties by text. Each of the
    three picks is a ``min`` over the distinct (issue, value) set, which
    aggregates partially on every executor instead of ranking a whole class
    in one task.
    """
    ev = evaluations.select("id", "diagnosis").distinct().select("id", "diagnosis", diagnosis_issue().alias("issue"))
    ev = ev.where(F.col("issue").isNotNull())
    counts = ev.groupBy("issue").agg(F.count(F.lit(1)).alias("evaluations"))
    values = ev.where(F.col("diagnosis").isNotNull()).select(
        "issue", F.struct(F.length("diagnosis").alias("len"), F.col("diagnosis").alias("text")).alias("v")
    ).distinct()
    picks = []
    remaining = values
    for rank in range(EXAMPLES_PER_ISSUE):
        best = remaining.groupBy("issue").agg(F.min("v").alias(f"v{rank}"))
        picks.append(best)
        remaining = remaining.join(best, "issue", "inner").where(F.col("v") > F.col(f"v{rank}")).select("issue", "v")
    examples = reduce(lambda a, b: a.join(b, "issue", "left"), picks)
    example_list = F.filter(
        F.array(*[F.col(f"v{r}.text") for r in range(EXAMPLES_PER_ISSUE)]), lambda x: x.isNotNull()
    )
    joined = counts.join(examples, "issue", "left")
    return joined.select(
        "issue",
        "evaluations",
        F.when(F.col("issue") == "null", F.lit(None).cast("array<string>")).otherwise(example_list).alias("examples"),
    )


def attribute_spellings(clinical_characteristics: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """Every raw spelling of a characteristic or reason: kind, spelling, attribute, rows."""
    raw = clinical_characteristics.select(F.lit(CHARACTERISTIC_KIND).alias("kind"), F.col("name").alias("spelling")).unionByName(
        unfit_reasons.select(F.lit(UNFIT_REASON_KIND).alias("kind"), F.col("unfitReason").alias("spelling"))
    )
    return raw.groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("rows")).select(
        "kind", "spelling", attribute_name("spelling").alias("attribute"), "rows"
    )
