"""Rater reliability and latent image diagnoses by expectation-maximisation.

The model is the one-coin Dawid-Skene model: derm d gives an image its true
code with probability ``p_d`` and any one of the other K - 1 codes with
probability ``(1 - p_d) / (K - 1)``; true codes follow a prior ``pi``. The
latent code of an image ranges over the codes its derms gave it.

The labels are shuffled once, into one row per image with the derms behind each code.
A row is bounded by the image's derms, since labels are the counted evaluations. Every
round then reads these rows where they are:

* E-step: ``log pi_c`` plus, for each derm who gave c, the log ratio of being right to being
  wrong; normalised with a log-sum-exp over the image's codes. What all codes
  of an image share cancels out.
* M-step: ``p_d`` is the mean posterior of the codes derm d gave, ``pi_c``
  the mean posterior mass of c over images. Sums per derm and code are all that is shuffled.

The parameters reach the driver: one per derm, and one per code that is common enough to
exceed the least prior, EPSILON. Free texts given once are not among them in large tables.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code
from dermatrix.functions.sql_text import array_of
from dermatrix.operators.cleaning import counted_evaluations
from dermatrix.session import ensure_checkpoint_dir

EPSILON = 1e-6


class Reliability(NamedTuple):
    derms: DataFrame  # dermId, evaluations, reliability, iterations
    images: DataFrame  # imageId, diagnosis, probability


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _numbers(values: list[float]) -> str:
    return f"CAST({array_of(f'{v!r}D' for v in values)} AS ARRAY<DOUBLE>)"


def _posterior(panels: DataFrame, score: str) -> DataFrame:
    """Per image, the probability p of each code, from the SQL text of a code's log score over v."""
    scored = panels.select("imageId", "votes", F.expr(f"transform(votes, v -> {score})").alias("scores"))
    weights = scored.select("imageId", "votes", F.expr("transform(scores, s -> exp(s - array_max(scores)))").alias("weights"))
    total = weights.withColumn("total", F.expr("aggregate(weights, 0D, (t, w) -> t + w)"))
    p = "transform(votes, (v, i) -> named_struct('diagnosis', v.diagnosis, 'code', v.code, 'derms', v.derms, 'p', weights[i] / total))"
    return total.select("imageId", F.expr(p).alias("votes"))


def _panels(labels: DataFrame, common: list[str], derms: list[str]) -> DataFrame:
    """One row per image: imageId and votes, its codes with the numbers of the derms who gave them."""
    spark = labels.sparkSession
    codes = spark.createDataFrame(list(enumerate(common)), "code int, diagnosis string")
    numbers = spark.createDataFrame(list(enumerate(derms)), "derm int, dermId string")
    numbered = labels.join(F.broadcast(numbers), "dermId").join(F.broadcast(codes), "diagnosis", "left")
    given = numbered.repartition("imageId").groupBy("imageId", "diagnosis", "code").agg(F.sort_array(F.collect_list("derm")).alias("derms"))
    return given.groupBy("imageId").agg(F.sort_array(F.collect_list(F.struct("diagnosis", "code", "derms"))).alias("votes"))


def rater_reliability(
    evaluations: DataFrame, derms: DataFrame, max_iterations: int = 20, tolerance: float = 1e-4
) -> Reliability:
    spark = evaluations.sparkSession
    labels = _checkpoint(
        counted_evaluations(evaluations, derms).where(has_code("diagnosis")).select("imageId", "dermId", "diagnosis")
    )
    given = {r["dermId"]: r["count"] for r in labels.groupBy("dermId").count().collect()}
    raters = sorted(given)
    images = labels.select("imageId").distinct().count()
    sizes = _checkpoint(labels.groupBy("diagnosis").count())
    others = float(max(sizes.count() - 1, 1))
    # A code's prior is at most its labels per image.
    common = sorted(r["diagnosis"] for r in sizes.where(F.col("count") > EPSILON * images).collect())
    panels = _checkpoint(_panels(labels, common, raters))

    posterior = _posterior(panels, "ln(size(v.derms))")
    previous: dict[str, float] = {}
    accuracy: dict[str, float] = {}
    iteration = 0
    converged = False
    for iteration in range(1, max_iterations + 1):
        # Images without an id have no posterior; their labels count as wrong.
        vote = posterior.select("imageId", F.inline("votes")).withColumn("p", F.when(F.col("imageId").isNotNull(), F.col("p")).otherwise(0.0))
        by_derm = "transform(derms, d -> named_struct('derm', d, 'code', CAST(NULL AS INT)))"
        shares = vote.select("p", F.expr(f"inline(concat({by_derm}, array(named_struct('derm', CAST(NULL AS INT), 'code', code))))"))
        sums = shares.groupBy("derm", "code").agg(F.sum("p").alias("p")).collect()
        mass = {r["code"]: r["p"] for r in sums if r["code"] is not None}
        mean = {raters[r["derm"]]: r["p"] / given[raters[r["derm"]]] for r in sums if r["derm"] is not None}
        accuracy = {derm: min(max(p, EPSILON), 1 - EPSILON) for derm, p in mean.items()}

        priors = _numbers([math.log(max(mass[c] / images, EPSILON)) for c in range(len(common))])
        bonuses = _numbers([math.log(accuracy[d]) - math.log((1 - accuracy[d]) / others) for d in raters])
        score = f"coalesce({priors}[v.code], {math.log(EPSILON)!r}D) + aggregate(v.derms, 0D, (t, d) -> t + {bonuses}[d])"
        posterior = _posterior(panels, score)

        delta = max((abs(v - previous.get(k, math.inf)) for k, v in accuracy.items()), default=0.0)
        previous = accuracy
        converged = delta < tolerance
        if converged:
            break

    best = posterior.where(F.col("imageId").isNotNull()).select(
        "imageId", F.expr("array_max(transform(votes, v -> named_struct('p', v.p, 'diagnosis', v.diagnosis)))").alias("best")
    )
    image_table = best.select("imageId", F.col("best.diagnosis").alias("diagnosis"), F.col("best.p").alias("probability"))
    derm_table = spark.createDataFrame(
        [(d, given[d], accuracy[d], iteration, converged) for d in raters],
        "dermId string, evaluations long, reliability double, iterations int, converged boolean",
    )
    return Reliability(derm_table, image_table)
