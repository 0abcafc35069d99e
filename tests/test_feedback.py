"""Waiting times and feedback to derms on hand-worked rows."""

import pytest

from dermatrix.operators.bias import diagnosis_bias_by_derm
from dermatrix.operators.turnaround import diagnosis_turnaround


@pytest.fixture(scope="module")
def derms(spark):
    return spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "id string, name string")


def evaluations(spark, rows):
    table = spark.createDataFrame(rows, "id long, imageId long, diagnosis string, dermId string, loaded string")
    return table.selectExpr("id", "imageId", "diagnosis", "dermId", "CAST(NULL AS timestamp) AS createdAt", "CAST(loaded AS timestamp) AS loadedAt")


def test_waiting_images_stay_at_risk(spark, derms):
    days = [(1, "2026-01-01 00:00"), (2, "2026-01-01 00:00"), (3, "2026-01-01 00:00"), (4, "2026-01-01 09:00"), (5, "2026-02-01 00:00"), (6, None)]
    images = spark.createDataFrame(days, "imageId long, up string").selectExpr("imageId", "CAST(up AS timestamp) AS uploadedAt")
    found = diagnosis_turnaround(images, evaluations(spark, [
        (1, 1, "X", "a", "2026-01-01 02:59"), (1, 1, "X", "a", "2026-01-01 02:59"), (2, 1, "Y", "b", "2026-01-01 05:00"),
        (3, 2, "NEP", "a", "2026-01-01 01:00"), (4, 2, None, "b", "2026-01-01 01:00"), (5, 2, "X", "unknown", "2026-01-01 01:00"),
        (6, 3, "X", "c", "2026-01-01 10:00"), (7, 4, "X", "a", "2026-01-01 08:00"), (8, 6, "X", "a", "2026-01-01 12:00"),
    ]), derms)
    # image 4 was diagnosed before its upload time; image 2 waits until the last load, 12 hours
    got = [(r.month.month, r.hour, r.atRisk, r.diagnosed, round(r.waiting, 9)) for r in found.orderBy("month", "hour").collect()]
    assert got == [(1, 0, 4, 1, 0.75), (1, 2, 3, 1, 0.5), (1, 10, 2, 1, 0.25)]
    assert diagnosis_turnaround(images, evaluations(spark, []), derms).count() == 0


def test_expected_diagnoses_come_from_colleagues(spark, derms):
    day = "2026-01-01"
    found = diagnosis_bias_by_derm(evaluations(spark, [
        (1, 1, "X", "a", day), (2, 1, "X", "b", day), (3, 1, "NEP", "c", day), (4, 2, "X", "a", day), (5, 2, "Y", "b", day),
        (6, 3, "X", "a", day), (7, 3, None, "b", day), (8, 2, "Z", "unknown", day), (5, 2, "Y", "b", day),
    ]), derms)
    got = {(r.dermId, r.diagnosis): (r.images, r.expected, r.given, r.ratio) for r in found.collect()}
    assert got == {
        ("a", "X"): (2, 0.5, 2, 4), ("a", "NEP"): (2, 0.5, 0, 0), ("a", "Y"): (2, 1, 0, 0),
        ("b", "X"): (2, 1.5, 1, 1 / 1.5), ("b", "NEP"): (2, 0.5, 0, 0), ("b", "Y"): (2, 0, 1, None),
        ("c", "X"): (1, 1, 0, 0), ("c", "NEP"): (1, 0, 1, None),
    }
