"""Deal rows into shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts with one bucket for
everything; only a bucket whose rows exceed the byte limit is split on its next
hash bit, until every shard fits. The bytes under each prefix are summed before
anything is joined, so the directory has a few entries per shard, whatever the
number of rows, and it stays a distributed table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm.scratch import stored

LIMIT_BYTES = 64 * 1024 * 1024
STEP_BITS = 6


def _prefix(bits: int) -> Column:
    """The first bits of a row's 64-bit hash, as a number."""
    return F.shiftrightunsigned("hash_bits", 64 - bits)


def _split(sizes: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For cells of high bits that descend from oversized buckets of low bits: depth and size of their bucket.

    That is the first depth after low whose prefix fits; cells that fit at no depth keep high.
    """
    depths = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
    each = sizes.select("cell", "bytes", "rows", depths).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {high} - depth)"))
    buckets = each.groupBy("depth", "bucket").agg(F.sum("bytes").alias("bucket_bytes"), F.sum("rows").alias("bucket_rows"))
    fits = (F.col("bucket_bytes") <= limit) | (F.col("bucket_rows") == 1)
    choice = F.min(F.when(fits | (F.col("depth") == high), F.struct("depth", "bucket", "bucket_bytes", "bucket_rows")))
    return each.join(buckets, ["depth", "bucket"]).groupBy("cell").agg(choice.alias("b")).select("cell", "b.*")


def assign_shards(spark: SparkSession, docs: DataFrame, key: str = "doc_id", limit: int = LIMIT_BYTES) -> DataFrame:
    """The shard of every row of docs(key, text), sized by the UTF-8 bytes of text.

    Rows are hashed by key, so a key's shard depends on nothing but the byte
    counts. Rows that share a key (null included) are told apart by a hash of
    their text; exact copies of one row stay together. A shard exceeds limit only if it
    holds a single row, or copies of one row, which no hash bit can part. Null text has no bytes.

    Returns key, row_bytes, shard (depth and hash prefix, such as '03-5'),
    shard_bytes and shard_rows. Other columns are ignored.
    """
    hashed = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(key).isNull())
    rows = docs.select(F.col(key), hashed.alias("key_hash"), F.xxhash64("text").alias("text_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("row_bytes"))
    # the upper 48 bits come from the key, the rest part rows that share it
    bits = F.col("key_hash").bitwiseAND(F.lit(-65536)).bitwiseOR(F.shiftrightunsigned("text_hash", 48))
    rows = stored(spark, rows.select(key, "row_bytes", bits.alias("hash_bits")), "shard-rows")

    total = rows.agg(F.sum("row_bytes")).first()[0] or 0
    low, high = 0, min(64, max(1, math.ceil(math.log2(max(1, total / limit)))) + STEP_BITS)
    pending, done = rows, None
    while True:
        sizes = pending.groupBy(_prefix(high).alias("cell")).agg(F.sum("row_bytes").alias("bytes"), F.count("*").alias("rows"))
        directory = stored(spark, _split(sizes, low, high, limit), "shard-directory")
        placed = pending.withColumn("cell", _prefix(high)).join(directory, "cell")
        open_ = (F.col("bucket_bytes") > limit) & (F.col("bucket_rows") > 1)
        final = placed if high == 64 else placed.filter(~open_)
        final = final.select(
            key,
            "row_bytes",
            F.concat_ws("-", F.lpad(F.col("depth").cast("string"), 2, "0"), F.lower(F.hex("bucket"))).alias("shard"),
            F.col("bucket_bytes").alias("shard_bytes"),
            F.col("bucket_rows").alias("shard_rows"),
        )
        done = final if done is None else done.unionByName(final)
        if high == 64 or directory.filter(open_).isEmpty():
            return done
        pending = stored(spark, placed.filter(open_).select(key, "row_bytes", "hash_bits"), "shard-rows")
        low, high = high + 1, min(64, high + STEP_BITS)


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write docs as Parquet with one folder per shard, shard=<name>; keys must be unique."""
    docs.join(assigned.select(key, "shard"), key).repartition("shard").write.partitionBy("shard").parquet(path)
