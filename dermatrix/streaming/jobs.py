"""Structured Streaming jobs over evaluation batches and uploaded files.

Sources are folders of Parquet files that grow as batches are delivered.
Every job keeps its progress in a checkpoint folder, so stopping and starting
it again resumes where it stopped without losing or repeating rows. Each
``run_*`` function processes everything available, then stops
(``availableNow``), and returns the job's output table read as a batch.

Results that change are kept as versions: each micro-batch publishes its rows as a
batch of its own (see ``sources.batches``), and readers take the newest version of each
key. A crash at any point loses nothing, since a micro-batch that is run again is either
published already or has left no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermatrix.functions.columns import is_nep, utc_hour
from dermatrix.operators.attributes import attribute_values, branch_kind
from dermatrix.operators.cleaning import derm_names
from dermatrix.operators.joins import narrow_to_few
from dermatrix.session import scratch_path
from dermatrix.sources import uploads
from dermatrix.sources.batches import BATCH, compact, path_exists, publish, read_batches

EVALUATION_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("imageId", T.LongType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("dermId", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("loadedAt", T.TimestampType()),
    ]
)

UPLOAD_LINE = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNo", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrivedAt", T.TimestampType()),
    ]
)

# Files read per micro-batch.
FILES_PER_BATCH = 1


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over the Parquet files delivered into ``source``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_evaluation_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                         watermark_delay: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append each evaluation id once to a Parquet table.

    Without a watermark the state keeps every id ever seen, which is exact
    for any arrival order. Copies are whole copies and share loadedAt, so
    with ``watermark_delay`` the key (id, loadedAt) lets the state forget ids
    once loadedAt falls behind the watermark; use it when the source
    delivers in loadedAt order within that delay.
    """
    stream = read_stream(spark, source, EVALUATION_ROW, files_per_batch)
    if watermark_delay:
        deduped = stream.withWatermark("loadedAt", watermark_delay).dropDuplicates(["id", "loadedAt"])
    else:
        deduped = stream.dropDuplicates(["id"])
    query = (
        deduped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    _await(query)
    return spark.read.schema(EVALUATION_ROW).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], EVALUATION_ROW)


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dermId", utc_hour("createdAt").alias("hour")).agg(
        F.count(F.lit(1)).alias("evaluations"), F.count_if(is_nep("diagnosis")).alias("nep")
    )


HOURLY_COUNT = T.StructType(
    [
        T.StructField("dermId", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("evaluations", T.LongType()),
        T.StructField("nep", T.LongType()),
    ]
)


def newest_hourly_counts(versions: DataFrame) -> DataFrame:
    """The counts that the last batch gave for each derm and hour."""
    newest = versions.groupBy("dermId", "hour").agg(F.max(F.struct(BATCH, "evaluations", "nep")).alias("newest"))
    return newest.select("dermId", "hour", "newest.evaluations", "newest.nep")


def run_hourly_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Evaluations and 'NEP's per (dermId, hour of createdAt), corrected as late rows arrive.

    Copies are dropped by id first. Each micro-batch publishes the hours it changed.
    """
    stream = read_stream(spark, source, EVALUATION_ROW, files_per_batch).where(F.col("createdAt").isNotNull())
    counts = _hourly(stream.dropDuplicates(["id"]))

    def append(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch.sparkSession, output, "hours", batch, batch_id, repeat=True)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    return newest_hourly_counts(read_batches(spark, output, "hours", HOURLY_COUNT))


def compact_hourly_counts(spark: SparkSession, output: str) -> None:
    compact(spark, output, {"hours": (HOURLY_COUNT, newest_hourly_counts)})


def publish_version(spark: SparkSession, store: str, table: str, rows: DataFrame, batch_id: int, repeat: bool = False) -> None:
    """Publish a micro-batch's rows under a name that sorts by batch_id; a repeated micro-batch adds nothing."""
    name = f"{batch_id:012d}"
    publish(spark, store, {table: rows.withColumn(BATCH, F.lit(name))}, [name], repeat)


def run_hourly_counts_watermark(spark: SparkSession, source: str, output: str, checkpoint: str,
                                lateness: str = "1 day", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly counts per derm that are final once the watermark passes the hour.

    Rows whose createdAt is older than the watermark (the latest createdAt
    seen minus ``lateness``) are dropped, and each hour is appended once,
    after it closes; the state holds only open hours and recent ids.
    """
    stream = (
        read_stream(spark, source, EVALUATION_ROW, files_per_batch)
        .where(F.col("createdAt").isNotNull())
        .withWatermark("createdAt", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    counts = stream.groupBy("dermId", F.window("createdAt", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("evaluations"), F.count_if(is_nep("diagnosis")).alias("nep")
    )
    query = (
        counts.select("dermId", F.col("w.start").alias("hour"), "evaluations", "nep")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    _await(query)
    return spark.read.schema(HOURLY_COUNT).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], HOURLY_COUNT)


# One row per version of an (imageId, dermId): its evaluation with all attributes.
MATRIX_VERSION = T.StructType(
    [
        T.StructField("imageId", T.LongType()),
        T.StructField("dermId", T.StringType()),
        T.StructField("derm", T.StringType()),
        T.StructField("evaluationId", T.LongType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField(
            "attributes",
            T.ArrayType(
                T.StructType(
                    [T.StructField("kind", T.StringType()), T.StructField("attribute", T.StringType()), T.StructField("value", T.BooleanType())]
                )
            ),
        ),
    ]
)


def newest_evaluations(versions: DataFrame) -> DataFrame:
    """The version with the highest evaluationId of each (imageId, dermId), whichever batch brought it."""
    rest = [c for c in MATRIX_VERSION.fieldNames() if c not in ("imageId", "dermId", "evaluationId")]
    newest = versions.groupBy("imageId", "dermId").agg(F.max(F.struct("evaluationId", *rest)).alias("newest"))
    return newest.select("imageId", "dermId", "newest.*").select(*MATRIX_VERSION.fieldNames())


def run_matrix_long(spark: SparkSession, source: str, derms: DataFrame, clinical_characteristics: DataFrame,
                    unfit_reasons: DataFrame, output: str, checkpoint: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the long-form matrix current as evaluation batches arrive.

    Per micro-batch, the highest id per (imageId, dermId) gets its attributes and is
    published as a version. Stored rows are not read, and for all but very large batches,
    only the lookup rows of the batch's evaluations are shuffled.
    """
    names = derm_names(derms)

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        best = batch.join(names, "dermId").groupBy("imageId", "dermId", "derm").agg(F.max(F.struct("id", "diagnosis")).alias("best"))
        path = scratch_path(session, "batch-evaluations")
        best.select("imageId", "dermId", "derm", "best.*").write.parquet(path)
        best = session.read.parquet(path)
        own = narrow_to_few("evaluationId", best.select(F.col("id").alias("evaluationId")), clinical_characteristics, unfit_reasons)
        attributes = best.join(attribute_values(*own), F.col("id") == F.col("evaluationId"), "left")
        on_branch = F.when(F.col("kind") == branch_kind(), F.struct("kind", "attribute", "value"))
        rows = attributes.groupBy("imageId", "dermId", "derm", F.col("id").alias("evaluationId"), "diagnosis").agg(
            F.sort_array(F.collect_list(on_branch)).alias("attributes")
        )
        publish_version(session, output, "evaluations", rows, batch_id)

    query = (
        read_stream(spark, source, EVALUATION_ROW, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    newest = newest_evaluations(read_batches(spark, output, "evaluations", MATRIX_VERSION))
    return newest.select(*MATRIX_VERSION.fieldNames()[:-1], F.inline_outer("attributes"))


def compact_matrix_long(spark: SparkSession, output: str) -> None:
    """Join the versions published so far into one batch, so that readers open fewer files."""
    compact(spark, output, {"evaluations": (MATRIX_VERSION, newest_evaluations)})


INGESTED_LINE = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("lineNo", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def run_upload_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest uploaded files as they arrive: accepted rows per kind, rejected files listed.

    All lines of a file arrive in the same delivery, so each micro-batch judges whole
    files. It parses them once and publishes one table per kind and the rejected files
    together, so a restart neither loses nor repeats a file's rows.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, f"{batch_id:012d}"
        path = scratch_path(session, "batch-lines")
        uploads.parsed_lines(batch).write.parquet(path)
        parsed = session.read.parquet(path)
        accepted = uploads.accepted_from_parsed(parsed)
        tables = {kind: accepted.where(F.col("kind") == kind).drop("kind") for kind in uploads.UPLOAD_KIND_RECORDS}
        tables["rejected"] = uploads.upload_file_validation(batch, parsed).where(~F.col("accepted"))
        publish(session, output, {table: rows.withColumn(BATCH, F.lit(name)) for table, rows in tables.items()}, [name])

    query = (
        read_stream(spark, source, UPLOAD_LINE, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    kinds = [
        read_batches(spark, output, kind, INGESTED_LINE).select(F.lit(kind).alias("kind"), *INGESTED_LINE.fieldNames())
        for kind in sorted(uploads.UPLOAD_KIND_RECORDS)
    ]
    every = kinds[0]
    for rows in kinds[1:]:
        every = every.unionByName(rows)
    return every
