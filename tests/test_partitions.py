"""Work per task stays bounded as tables grow."""

from dermatrix.operators import joins, quality, reliability
from dermatrix.sources.tables import Inputs


def test_child_rows_are_dealt_over_more_partitions_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 10)
    marks = [(i, "Scales", True) for i in range(200)] + [(7, "scales", False), (500, "Crust", None), (500, "Crust", None)]
    inputs = Inputs(
        derms=None,
        evaluations=spark.createDataFrame([(i, "NEP" if i == 7 else "L40.0") for i in [*range(200), 7]], "id long, diagnosis string"),
        clinical_characteristics=spark.createDataFrame(marks, "evaluationId long, name string, selected boolean"),
        unfit_reasons=spark.createDataFrame([(8, "Dark"), (7, "Dark")], "evaluationId long, unfitReason string"),
    )
    orphans, misplaced = quality.orphan_child_rows(inputs), quality.misplaced_child_rows(inputs)
    assert [tuple(r) for r in orphans.collect()] == [("characteristic", 500, 2)]
    assert {tuple(r) for r in misplaced.collect()} == {("characteristic", 7, "scales", "NEP", 2), ("unfit_reason", 8, "dark", "L40.0", 1)}
    for report in (orphans, misplaced):
        assert "hashpartitioning(evaluationId#" in (plan := report._jdf.queryExecution().toString()) and ", 41)" in plan


def test_rounds_of_the_reliability_estimate_do_not_shuffle_labels(spark):
    # Made-up ratings of 300 images by three derms.
    rows = [(3 * i + d, i, "AB"[(i + (d == 2 and i % 3 == 0)) % 2], f"d{d}", None, None) for i in range(300) for d in range(3)]
    ev = spark.createDataFrame(rows, "id long, imageId long, diagnosis string, dermId string, createdAt timestamp, loadedAt timestamp")
    derms = spark.createDataFrame([(f"d{d}", f"D{d}") for d in range(3)], "id string, name string")
    images = reliability.rater_reliability(ev, derms).images
    assert images.count() == 300
    assert "Exchange" not in images._jdf.queryExecution().executedPlan().toString()
