"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet, and returns the
columns of documents; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm import queries
from dermatrix.llm.decontamination import mark_leaks
from dermatrix.llm.line_dedup import dedup_lines
from dermatrix.llm.near_duplicates import near_duplicates
from dermatrix.llm.packing import pack_documents
from dermatrix.llm.quality import passes_quality
from dermatrix.llm.scratch import prepare_workers, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts don't; repeated rows are judged alike."""
    prepare_workers(spark)
    return docs.filter(passes_quality("text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those with no word left go.

    n_chars follows the text. Null texts pass unchanged, and so do rows without a doc_id.
    """
    prepare_workers(spark)
    clean = dedup_lines(spark, docs).filter(F.col("removed_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.col("removed_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Null and blank texts are nobody's copies, and rows without a doc_id stay.
    """
    prepare_workers(spark)
    others = near_duplicates(spark, docs).filter("not kept").select("doc_id")
    return docs.join(stored(spark, others, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null texts hold none."""
    benchmark = queries.corpus_table(spark, sf_dir, "benchmark")
    return mark_leaks(spark, docs, benchmark).filter(F.size("leaks") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids in training sequences; a null text is an empty one."""
    prepare_workers(spark)
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each to the stored result of the one before."""
    docs = queries.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
