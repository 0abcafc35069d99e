"""The corpus jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermatrix.llm.chat import conversation_digests, format_conversations
from dermatrix.llm.clustering import cluster_vectors
from dermatrix.llm.decontamination import mark_leaks
from dermatrix.llm.exact_duplicates import exact_duplicates
from dermatrix.llm.fill_in_middle import fill_in_middle, with_restored_text
from dermatrix.llm.language import fit_language_model, identify_language
from dermatrix.llm.line_dedup import dedup_lines
from dermatrix.llm.near_duplicates import near_duplicates
from dermatrix.llm.packing import pack_documents
from dermatrix.llm.quality import judge_quality
from dermatrix.llm.scratch import prepare_workers
from dermatrix.llm.sharding import assign_shards
from dermatrix.llm.token_counts import section_tokens
from dermatrix.llm.toxicity import learn_density, learn_lexicon, score_toxicity
from dermatrix.sources.tables import read_table


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, in a session whose Python workers are ready for texts."""
    prepare_workers(spark)
    return read_table(spark, folder, name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    found = identify_language(spark, docs, model, "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document at a similarity of 0.85, and which one to keep."""
    return near_duplicates(spark, corpus_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(corpus_table(spark, folder, "documents"), "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds at least 80% of the item's shingles."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_leaks(spark, docs, corpus_table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("leaks")).withColumn("containment", F.col("shared") / F.col("item_shingles"))


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learnt from four fifths of the labels; the rest is held out."""
    docs = corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    lexicon = learn_lexicon(docs, labels)
    found = score_toxicity(spark, docs, lexicon, "doc_id", density=learn_density(spark, docs, labels, lexicon))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return assign_shards(spark, corpus_table(spark, folder, "documents"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every line of every document."""
    return section_tokens(corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, dealt into training sequences of at most 2048 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its rendered form."""
    return conversation_digests(format_conversations(conversations))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus at a similarity of 0.8."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(spark, docs)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group with equal texts stays, the one with the largest doc_id."""
    found = exact_duplicates(spark, corpus_table(spark, folder, "documents"), keep="largest")
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for learning to fill in a middle, with checksums of it and of the text restored from it."""
    forms = with_restored_text(fill_in_middle(corpus_table(spark, folder, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return forms.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components, its distance to the centroid, and how tight clusters are."""
    found, centroids = cluster_vectors(spark, corpus_table(spark, folder, "embeddings"), dims=64)
    centroids = centroids.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
    return found.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
