"""Which diagnoses a derm gives more or less often than colleagues do on the same images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import ratio
from dermatrix.operators.cleaning import counted_evaluations
from dermatrix.operators.joins import checked_broadcast


def diagnosis_bias_by_derm(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per derm and diagnosis, how often it was given and how often colleagues' readings lead one to expect it.

    Columns: dermId, diagnosis, images, expected, given, ratio. NEP counts as a
    diagnosis, null does not. expected adds up, over the derm's images with another
    reader, the share of the other readers who gave the diagnosis. ratio is null where
    nobody else gave it.

    A derm counts once per image, so the registry bounds what one image holds. An
    image yields a row for each reader and different diagnosis, combined before the shuffle.
    """
    read = counted_evaluations(evaluations, derms).where("diagnosis IS NOT NULL")
    shared = read.groupBy("imageId").agg(F.collect_list(F.struct("dermId", "diagnosis")).alias("readings")).where(F.size("readings") > 1)
    votes = shared.select("readings", F.explode(F.array_distinct("readings.diagnosis")).alias("diagnosis")).select(
        "diagnosis",
        (F.size("readings") - 1).alias("colleagues"),
        F.size(F.filter("readings", lambda r: r["diagnosis"] == F.col("diagnosis"))).alias("votes"),
        F.explode("readings").alias("reading"),
    )
    own = (F.col("reading.diagnosis") == F.col("diagnosis")).cast("int")
    found = votes.groupBy("reading.dermId", "diagnosis").agg(
        F.sum((F.col("votes") - own) / F.col("colleagues")).alias("expected"), F.sum(own).alias("given")
    )
    images = checked_broadcast(found.groupBy("dermId").agg(F.sum("given").alias("images")))
    return found.join(images, "dermId").select(
        "dermId", "diagnosis", "images", "expected", "given", ratio(F.col("given"), F.col("expected")).alias("ratio")
    )
