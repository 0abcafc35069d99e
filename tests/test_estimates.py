"""Sketch estimates stay within their stated error; models beat trivial baselines."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir

from dermatrix.operators import approx, model, reliability
from dermatrix.operators.cleaning import derm_names, distinct_evaluations
from dermatrix.sources.tables import read_inputs
from dermatrix.plans import jobs

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def data(spark):
    return read_inputs(spark, sf_dir(SCALE))


def test_distinct_images_within_five_percent(spark, data):
    est = {r.dermId: r.images for r in approx.approx_distinct_images_by_derm(data.evaluations, data.derms).collect()}
    exact = {
        r.dermId: r.n
        for r in data.evaluations.join(derm_names(data.derms).select("dermId"), "dermId", "left_semi")
        .groupBy("dermId").agg(F.countDistinct("imageId").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_tolerance(spark, data):
    got = {r.dermId: r for r in approx.approx_load_delay_quantiles(data.evaluations, data.derms).collect()}
    delays = (
        distinct_evaluations(data.evaluations)
        .where(F.col("createdAt").isNotNull())
        .join(derm_names(data.derms).select("dermId"), "dermId", "left_semi")
        .select("dermId", ((F.unix_micros("loadedAt") - F.unix_micros("createdAt")) / 1e6).alias("d"))
        .groupBy("dermId").agg(F.sort_array(F.collect_list("d")).alias("ds"))
        .collect()
    )
    assert len(delays) == len(got)
    for r in delays:
        ds, n = r.ds, len(r.ds)
        est = got[r.dermId]
        assert est.n == n
        tolerance = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, est.p50), (0.9, est.p90), (0.99, est.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == value]
            assert ranks, "estimate must be one of the derm's delays"
            assert min(abs(rk - exact_rank) for rk in ranks) <= tolerance


def test_top_diagnoses_are_exact(spark, data):
    rows = approx.top_diagnoses(data.evaluations).collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    counts = (
        data.evaluations.select("id", "diagnosis").distinct().where(F.col("diagnosis").isNotNull())
        .groupBy("diagnosis").count().orderBy(F.col("count").desc(), "diagnosis").limit(10).collect()
    )
    assert [(r.diagnosis, r.evaluations) for r in rows] == [(c.diagnosis, c["count"]) for c in counts]


def test_model_learns_diagnoses_from_marks(spark):
    # Made-up evaluations: the one characteristic marked present tells the diagnosis.
    signs = {"A10.0": "Scales", "B20.0": "Papule", "C30.0": "Nodule"}
    rows = [(i, i, list(signs)[i % 3], "derm-1", None, None) for i in range(600)]
    marks = [(i, name, name == signs[code]) for i, _, code, *_ in rows for name in signs.values()]
    ev = spark.createDataFrame(rows, "id long, imageId long, diagnosis string, dermId string, createdAt timestamp, loadedAt timestamp")
    derms = spark.createDataFrame([("derm-1", "D1")], "id string, name string")
    cc = spark.createDataFrame(marks, "evaluationId long, name string, selected boolean")
    report = {r.split: r for r in model.diagnosis_model_report(ev, derms, cc).collect()}
    assert report["test"].accuracy > report["test"].baselineAccuracy + 0.5
    assert all(0 < r.probability <= 1 for r in model.diagnosis_predictions(ev, derms, cc).collect())


def test_reliability_ranks_a_random_rater_last(spark):
    # Made-up ratings: three derms agree on every image, the fourth rotates codes.
    rows = []
    eid = 0
    codes = ["A10.0", "B20.0", "C30.0"]
    for image in range(60):
        truth = codes[image % 3]
        for d in range(1, 4):
            eid += 1
            rows.append((eid, image, truth if (image + d) % 10 else codes[(image + 1) % 3], f"derm-{d}", None, None))
        eid += 1
        rows.append((eid, image, codes[(image * 7 + 1) % 3], "derm-4", None, None))
    ev = spark.createDataFrame(rows, "id long, imageId long, diagnosis string, dermId string, createdAt timestamp, loadedAt timestamp")
    derms = spark.createDataFrame([(f"derm-{d}", f"D{d}") for d in range(1, 5)], "id string, name string")
    result = reliability.rater_reliability(ev, derms)
    scores = {r.dermId: r.reliability for r in result.derms.collect()}
    assert min(scores, key=scores.get) == "derm-4"
    truth = {r.imageId: r.diagnosis for r in result.images.collect()}
    assert sum(truth[i] == codes[i % 3] for i in range(60)) >= 57
