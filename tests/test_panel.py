"""Krippendorff's alpha on hand-worked ratings."""

import pytest

from dermatrix.operators.agreement import krippendorff_alpha, panel_reliability


def test_alpha_with_missing_values(spark):
    # A well-known worked example: four raters, twelve units, ratings missing; nominal alpha is 0.743.
    table = [
        [1, 2, 3, 3, 2, 1, 4, 1, 2, None, None, None],
        [1, 2, 3, 3, 2, 2, 4, 1, 2, 5, None, 3],
        [None, 3, 3, 3, 2, 3, 4, 2, 2, 5, 1, None],
        [1, 2, 3, 3, 2, 4, 4, 1, 2, 5, 1, None],
    ]
    rows = [("q", unit, str(v)) for rater in table for unit, v in enumerate(rater) if v is not None]
    found = krippendorff_alpha(spark.createDataFrame(rows, "question string, unit int, value string"), ["question"], "unit", "value").first()
    assert (found.images, found.ratings) == (11, 40)
    assert found.alpha == pytest.approx(0.743, abs=5e-4)


def test_panel_counts_each_derm_once(spark):
    derms = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "id string, name string")
    rows = [(1, 1, "X", "a"), (2, 1, "X", "b"), (3, 1, "NEP", "c"), (4, 2, "X", "a"), (5, 2, "Y", "b"), (6, 3, "X", "a"),
            (7, 2, "Y", "a"), (7, 2, "Y", "a"), (8, 3, "X", "unknown"), (9, 4, None, "a"), (10, 4, "X", "b")]
    evaluations = spark.createDataFrame(rows, "id long, imageId long, diagnosis string, dermId string").selectExpr(
        "*", "timestamp'2026-01-01' AS createdAt", "timestamp'2026-01-01' AS loadedAt")
    marks = [(1, "Scales", True), (1, "SCALES", False), (2, "scales", False), (3, "scales", True), (5, "scales", None), (7, "scales", True)]
    found = panel_reliability(evaluations, derms, spark.createDataFrame(marks, "evaluationId long, name string, selected boolean"))
    got = {(r.question, r.attribute): tuple(r)[2:] for r in found.collect()}
    # unfit: images 1 (f, f, t), 2 (f, f), 4 (f, f); n = 7; observed 4/2/7, expected 2*6/42
    assert got["unfit", None] == pytest.approx((3, 7, 2 / 7, 2 / 7, 0))
    # diagnosis: images 1 (X, X) and 2 (Y, Y); expected 2*2*2/12
    assert got["diagnosis", None] == pytest.approx((2, 4, 0, 2 / 3, 1))
    assert got["characteristic", "scales"] == pytest.approx((1, 2, 1, 1, 0))
    assert len(got) == 3
