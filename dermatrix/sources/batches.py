"""Tables that grow by whole batches, each published at once or not at all.

A batch may add rows to several tables. They are written to files of their own, and
the batch counts from the moment its marker is created, which happens last. So a
run that stops halfway leaves nothing that readers see, and a batch that is
published already is not written again. No file is changed or removed.

Where newer batches replace rows of older ones, readers take the newest version of
each key, and ``compact`` now and then writes those versions as one batch that
stands for all before it. The superseded files stay until the store's owner removes them.

    <store>/<table>/attempt=<attempt>/batch=<name>/*.parquet
    <store>/_published/<name>.<attempt>
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
COMPACTED = "~"  # ends the name of a batch that stands for those before it; sorts behind letters and digits
_PLACE = T.StructType([T.StructField("attempt", T.StringType()), T.StructField(BATCH, T.StringType())])


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def _markers(spark: SparkSession, store: str) -> dict[str, str]:
    files, place = _file_system(spark, f"{store}/_published")
    if not files.exists(place):
        return {}
    names = sorted((status.getPath().getName() for status in files.listStatus(place)), reverse=True)
    return dict(sorted(tuple(name.rsplit(".", 1)) for name in names))


def published(spark: SparkSession, store: str) -> dict[str, str]:
    """The batches to read, in order of their names, and the attempt that wrote each."""
    known = _markers(spark, store)
    whole = max((name for name in known if name.endswith(COMPACTED)), default="")
    return {name: attempt for name, attempt in known.items() if name >= whole}


def publish(spark: SparkSession, store: str, tables: Mapping[str, DataFrame], names: Iterable[str], repeat: bool = False) -> list[str]:
    """Write and publish the named batches that are not published yet, and return their names.

    Each table holds the rows of all these batches, with a text column ``batch`` that
    tells them apart. A batch may lack rows in any table. With repeat, published batches are
    written once more, for streams that must compute a repeated micro-batch to the end to keep
    their state; readers see one of the equal copies.
    """
    known = {} if repeat else _markers(spark, store)
    new = sorted(set(names) - set(known))
    if not new:
        return []
    attempt = uuid.uuid4().hex
    for table, rows in tables.items():
        rows.where(F.col(BATCH).isin(new)).write.partitionBy(BATCH).parquet(f"{store}/{table}/attempt={attempt}")
    for name in new:
        files, marker = _file_system(spark, f"{store}/_published/{name}.{attempt}")
        files.mkdirs(marker.getParent())
        files.createNewFile(marker)
    return new


def read_batches(spark: SparkSession, store: str, table: str, schema: T.StructType, names: Iterable[str] | None = None) -> DataFrame:
    """The rows of a table's published batches, or of those named, with their ``batch``.

    The choice is a filter on partition folders, so files of other batches are not read.
    """
    path = f"{store}/{table}"
    known = published(spark, store)
    wanted = [f"{name}.{known[name]}" for name in (known if names is None else names) if name in known]
    if not wanted or not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([*schema.fields, _PLACE[BATCH]]))
    stored = spark.read.schema(T.StructType([*schema.fields, *_PLACE.fields])).parquet(path)
    return stored.where(F.concat_ws(".", BATCH, "attempt").isin(wanted)).drop("attempt")


def compact(spark: SparkSession, store: str, tables: Mapping[str, tuple[T.StructType, Callable[[DataFrame], DataFrame]]]) -> None:
    """Write one batch that replaces all published so far.

    tables names every table of the store, with its schema and the function that keeps what still counts.
    """
    names = list(published(spark, store))
    if len(names) > 1:
        name = names[-1] + COMPACTED
        kept = {table: newest(read_batches(spark, store, table, schema, names)) for table, (schema, newest) in tables.items()}
        publish(spark, store, {table: rows.withColumn(BATCH, F.lit(name)) for table, rows in kept.items()}, [name])
