"""Cleaning steps every count starts from.

* Rows that share an evaluation id are whole copies of one delivered row.
* One derm may evaluate an image more than once; the matrix keeps the
  evaluation with the highest id for each (imageId, dermId).
* A derm is the registry row whose id equals dermId exactly.

The per-(imageId, dermId) choice is an aggregation, not a window: partial
aggregation on the map side collapses a hot image (a calibration image read
by every derm) before the shuffle, so no task receives all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.operators.joins import checked_broadcast

EVALUATION_COLUMNS = ["id", "imageId", "diagnosis", "dermId", "createdAt", "loadedAt"]


def distinct_evaluations(evaluations: DataFrame) -> DataFrame:
    """One row per distinct evaluations row (all six columns, nulls equal)."""
    return evaluations.select(*EVALUATION_COLUMNS).distinct()


def _times(evaluations: DataFrame) -> list[str]:
    return [c for c in ("createdAt", "loadedAt") if c in evaluations.columns]


def latest_per_image_derm(evaluations: DataFrame, *carry: str) -> DataFrame:
    """Per (imageId, dermId), dermId as exact text, the evaluation with the highest id.

    Copies share their id and are whole copies, so the max over a struct that
    leads with id picks one well-defined row. ``carry`` names columns that
    depend on dermId alone (such as the derm's name) and pass through.
    createdAt and loadedAt are kept if evaluations has them.
    """
    kept = ["id", "diagnosis", *_times(evaluations)]
    best = F.max(F.struct(*kept)).alias("best")
    return (
        evaluations.groupBy("imageId", "dermId", *carry)
        .agg(best)
        .select("imageId", "dermId", *carry, *[F.col(f"best.{c}").alias(c) for c in kept])
    )


def derm_names(derms: DataFrame) -> DataFrame:
    """(dermId, derm): the registry as a join side, checked small before broadcast."""
    return checked_broadcast(derms.select(F.col("id").alias("dermId"), F.col("name").alias("derm")))


def known_derm_evaluations(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Evaluations whose dermId equals a registry id exactly, with the derm's name added."""
    return evaluations.join(derm_names(derms), "dermId", "inner")


def counted_evaluations(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """The evaluations the matrix counts: known derms only, highest id per (imageId, dermId).

    Columns: imageId, dermId, derm, id, diagnosis, createdAt, loadedAt. The
    registry join is a broadcast on the map side, before the shuffle.
    """
    return latest_per_image_derm(known_derm_evaluations(evaluations, derms), "derm")


def named_latest_evaluations(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Highest id per (imageId, dermId) for every dermId, known or not; derm is null when unknown.

    Keeps images seen only by unknown derms, which still get a matrix row.
    """
    latest = latest_per_image_derm(evaluations)
    return latest.join(derm_names(derms), "dermId", "left").select(
        "imageId", "dermId", "derm", "id", "diagnosis", *_times(latest)
    )


def evaluations_with_derm(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Every evaluations row, repeats kept, with the name of its derm or null."""
    return evaluations.join(derm_names(derms), "dermId", "left").select(
        "id", "imageId", "diagnosis", "dermId", "derm"
    )
