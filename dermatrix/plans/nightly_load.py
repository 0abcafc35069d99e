"""Load each day's export files as one strict batch.

A day's files belong together: evaluations without their marks would give wrong
matrix rows. So all files that arrive on a UTC day form one batch, and a single
malformed line anywhere in it keeps the whole batch out. Batches are checked before any
row is written. Sound ones are published to one table per kind (see ``sources.batches``).
A day that was refused can be loaded again once its files have been sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermatrix.functions.columns import utc_day
from dermatrix.schemas import UPLOAD_KIND_RECORDS
from dermatrix.session import ensure_checkpoint_dir
from dermatrix.sources import uploads
from dermatrix.sources.batches import BATCH, publish, published, read_batches

# Lines of a file that share a join key. A file of any size spreads over many keys.
SECTION_LINES = 100_000


def delivered_files(lines: DataFrame) -> DataFrame:
    """Per file: fileName, day (UTC date of its earliest arrival), dataLines, lastLine and badLine (its first malformed line)."""
    files = lines.groupBy("fileName").agg(
        utc_day(F.min("arrivedAt")).alias("day"), F.count_if(F.col("lineNo") > 1).alias("dataLines"), F.max("lineNo").alias("lastLine")
    )
    bad = uploads.rejected_upload_lines(lines).groupBy("fileName").agg(F.min("lineNo").alias("badLine"))
    return files.join(bad, "fileName", "left")


def daily_batches(files: DataFrame) -> DataFrame:
    """Per day with a file: day, files, dataLines, aborted, badFile and badLine (the first malformed line by file name)."""
    first_bad = F.min(F.when(F.col("badLine").isNotNull(), F.struct("fileName", "badLine")))
    days = files.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.sum("dataLines").alias("dataLines"), first_bad.alias("bad"))
    return days.select(
        "day", "files", "dataLines", F.col("bad").isNotNull().alias("aborted"), F.col("bad.fileName").alias("badFile"), F.col("bad.badLine").alias("badLine")
    )


def stored_record(kind: str) -> T.StructType:
    """The columns of a kind's table: where each row came from, then its declared record."""
    origin = [T.StructField("fileName", T.StringType()), T.StructField("lineNo", T.IntegerType())]
    return T.StructType([*origin, *UPLOAD_KIND_RECORDS[kind].fields])


def _rows(lines: DataFrame, kind: str, accepted: DataFrame) -> DataFrame:
    """The kind's typed rows in accepted files, with the batch they belong to."""
    own = uploads.parsed_lines(lines.where(uploads.upload_kind(F.col("fileName")) == kind))
    section = (F.col("lineNo") / SECTION_LINES).cast("int")
    sections = accepted.select("fileName", BATCH, F.explode(F.sequence(F.lit(0), (F.col("lastLine") / SECTION_LINES).cast("int"))).alias("section"))
    typed = uploads.typed_from_accepted(own.withColumn("section", section).join(sections, ["fileName", "section"]), kind, BATCH)
    return typed.select(*stored_record(kind).fieldNames(), BATCH)


def strict_nightly_load(lines: DataFrame, store: str) -> DataFrame:
    """Publish every sound day of lines(fileName, lineNo, line, arrivedAt) to the store; report on each day.

    Columns: day, files, dataLines, aborted, badFile, badLine, and the rows that the store
    holds for the day per kind, all 0 if aborted. Running it again loads nothing twice.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    files = delivered_files(lines).checkpoint(eager=True)
    days = daily_batches(files).checkpoint(eager=True)
    accepted = files.join(days.where(~F.col("aborted")).select("day"), "day").withColumn(BATCH, F.col("day").cast("string"))
    names = [str(r["day"]) for r in days.where(~F.col("aborted")).select("day").collect()]
    new = sorted(set(names) - set(published(spark, store)))
    accepted = accepted.where(F.col(BATCH).isin(new))
    publish(spark, store, {kind: _rows(lines, kind, accepted) for kind in UPLOAD_KIND_RECORDS}, new)
    return days.join(loaded_rows(spark, store, names), "day", "left").fillna(0, list(UPLOAD_KIND_RECORDS))


def loaded_rows(spark: SparkSession, store: str, days: list[str]) -> DataFrame:
    """Per day with stored rows: day and the number of rows of each kind."""
    kinds = [
        read_batches(spark, store, kind, stored_record(kind), days).select(F.col(BATCH).cast("date").alias("day"), F.lit(kind).alias("kind"))
        for kind in UPLOAD_KIND_RECORDS
    ]
    every = kinds[0]
    for rows in kinds[1:]:
        every = every.unionByName(rows)
    return every.groupBy("day").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in UPLOAD_KIND_RECORDS])
