"""The stored per-image matrix, brought up to date with each day's loads.

What is stored are evaluations with their attributes, not finished rows: each day adds
the highest evaluation of every image and derm it touched. The matrix shows
the highest id per image and derm over all days, so no stored row is ever changed, and a
day that is run again adds nothing.

The matrix columns follow from counts kept beside the rows: for every derm and attribute,
how many shown evaluations use it. A day's changes to these counts depend only on the
images it touched, so neither the layout nor the rows need another look at all evaluations.

A day's marks and unfit reasons have to be there when the day is loaded. Where they come
later, ``matrix.image_matrix`` gives the full picture.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermatrix.functions.columns import utc_instant
from dermatrix.operators.cleaning import derm_names, latest_per_image_derm
from dermatrix.operators.joins import broadcast_if_few, narrow_to_few
from dermatrix.operators.matrix import MatrixColumn, cells_for_layout, evaluation_rows, layout_in_use
from dermatrix.operators.registry import assert_registry_usable
from dermatrix.session import scratch_path
from dermatrix.sources.batches import BATCH, COMPACTED, compact, publish, published, read_batches
from dermatrix.sources.tables import Inputs

ROWS = "evaluations"
USES = "column_uses"

STORED_EVALUATION = T.StructType(
    [
        T.StructField("imageId", T.LongType()),
        T.StructField("dermId", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)

# key is an attribute as in attrs, or empty for the derm's own two columns.
COLUMN_USE = T.StructType(
    [T.StructField("dermId", T.StringType()), T.StructField("key", T.StringType()), T.StructField("uses", T.LongType())]
)


def _day_end(day: dt.date) -> Column:
    after = day + dt.timedelta(days=1)
    return utc_instant(after.year, after.month, after.day)


def _same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def highest_evaluations(versions: DataFrame) -> DataFrame:
    """The stored evaluation with the highest id of each image and derm."""
    top = F.max_by(F.struct("id", "diagnosis", "attrs"), "id").alias("top")
    return versions.groupBy("imageId", "dermId").agg(top).select("imageId", "dermId", "top.*")


def total_uses(changes: DataFrame) -> DataFrame:
    """How many shown evaluations use each column; unused columns are left out."""
    return changes.groupBy("dermId", "key").agg(F.sum("uses").alias("uses")).where("uses != 0")


def _loaded_rows(inputs: Inputs, evaluations: DataFrame) -> DataFrame:
    """The highest of the evaluations per image and derm with its attributes, stored for the run.

    For a day's load, only the child rows of its evaluations are shuffled.
    """
    spark = evaluations.sparkSession
    path = scratch_path(spark, "loaded-evaluations")
    latest_per_image_derm(evaluations).write.parquet(path)
    latest = spark.read.parquet(path)
    ids = latest.select(F.col("id").alias("evaluationId"))
    marks, reasons = narrow_to_few("evaluationId", ids, inputs.clinical_characteristics, inputs.unfit_reasons)
    own = inputs._replace(evaluations=latest, clinical_characteristics=marks, unfit_reasons=reasons)
    path = scratch_path(spark, "loaded-rows")
    evaluation_rows(own).select(*STORED_EVALUATION.fieldNames()).write.parquet(path)
    return spark.read.schema(STORED_EVALUATION).parquet(path)


def column_changes(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """How the loaded rows change the number of shown evaluations that use each column."""
    touched = broadcast_if_few(loaded.select("imageId", "dermId"))
    before = stored.join(touched, _same(stored, touched, "imageId", "dermId"), "left_semi")
    both = before.withColumn("stored", F.lit(True)).unionByName(loaded.withColumn("stored", F.lit(False)))
    shown = both.groupBy("imageId", "dermId").agg(
        F.max_by("attrs", F.when(F.col("stored"), F.col("id"))).alias("before"), F.max_by("attrs", "id").alias("after")
    )

    def steps(attrs: str, change: int) -> Column:
        keys = F.concat(F.array(F.lit("")), F.map_keys(attrs))
        return F.transform(F.coalesce(keys, F.array()), lambda key: F.struct(key.alias("key"), F.lit(change).cast("long").alias("uses")))

    return total_uses(shown.select("dermId", F.inline(F.concat(steps("after", 1), steps("before", -1)))))


def load_through(inputs: Inputs, store: str, day: dt.date) -> None:
    """Add all evaluations loaded since the store's last day, up to the end of day (UTC).

    The first call fills the store. A day that the store holds already adds nothing.
    Fails if the store is past that day, since its rows can't be told apart any more.
    """
    spark = inputs.evaluations.sparkSession
    name = day.isoformat()
    last = max((batch.removesuffix(COMPACTED) for batch in published(spark, store)), default=None)
    if last is not None and last > name:
        raise ValueError(f"the stored matrix already holds loads up to {last}, later than {name}")
    if last == name:
        return
    new = inputs.evaluations.where(F.col("loadedAt") < _day_end(day))
    if last is not None:
        new = new.where(F.col("loadedAt") >= _day_end(dt.date.fromisoformat(last)))
    loaded = _loaded_rows(inputs, new)
    changes = column_changes(read_batches(spark, store, ROWS, STORED_EVALUATION).drop(BATCH), loaded)
    publish(spark, store, {table: rows.withColumn(BATCH, F.lit(name)) for table, rows in ((ROWS, loaded), (USES, changes))}, [name])


def stored_layout(spark: SparkSession, store: str, derms: DataFrame) -> list[MatrixColumn]:
    """The matrix columns in use, from the stored counts and the registry's present names."""
    uses = total_uses(read_batches(spark, store, USES, COLUMN_USE))
    key = F.when(F.col("key") != "", F.col("key")).alias("key")
    return layout_in_use(uses.join(derm_names(derms), "dermId").select("dermId", "derm", key))


def stored_matrix(spark: SparkSession, store: str, derms: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """The matrix that the store holds: ImageId and cells, for all images or those of images(imageId)."""
    assert_registry_usable(derms)
    versions = read_batches(spark, store, ROWS, STORED_EVALUATION)
    if images is not None:
        versions = versions.join(images, _same(versions, images, "imageId"), "left_semi")
    return cells_for_layout(highest_evaluations(versions), stored_layout(spark, store, derms))


def image_matrix_daily_refresh(inputs: Inputs, store: str, day: dt.date) -> DataFrame:
    """Bring the stored matrix up to the end of a day, and return the rows of the images loaded on it."""
    assert_registry_usable(inputs.derms)
    load_through(inputs, store, day)
    on_day = (F.col("loadedAt") >= _day_end(day - dt.timedelta(days=1))) & (F.col("loadedAt") < _day_end(day))
    images = inputs.evaluations.where(on_day).select("imageId").distinct()
    return stored_matrix(inputs.evaluations.sparkSession, store, inputs.derms, images)


def compact_matrix(spark: SparkSession, store: str) -> None:
    """Join the days stored so far into one, so that readers open fewer files."""
    compact(spark, store, {ROWS: (STORED_EVALUATION, highest_evaluations), USES: (COLUMN_USE, total_uses)})
