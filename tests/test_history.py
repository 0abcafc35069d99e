"""Past cells and columns, monthly agreement and confusion on hand-worked rows (all made up for the tests)."""

import datetime as dt

from dermatrix.operators import agreement, history
from dermatrix.sources.tables import Inputs

EV = "id long, imageId long, diagnosis string, dermId string, createdAt timestamp, loadedAt timestamp"


def at(day, hour=0, month=3):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def tables(spark, rows):
    derms = spark.createDataFrame([("d1", "Amy"), ("d2", "Bo")], "id string, name string")
    return spark.createDataFrame(rows, EV), derms


def test_late_lower_ids_are_never_shown(spark):
    evaluations, derms = tables(spark, [
        (5, 1, "A", "d1", None, at(2)),
        (5, 1, "A", "d1", None, at(2)),     # delivered twice
        (4, 1, "B", "d1", None, at(3)),     # arrives after a higher id
        (7, 1, "NEP", "d1", None, at(4)),
        (6, 1, "C", "d1", None, at(4)),     # arrives together with a higher id
        (9, 1, "D", "D1", None, at(5)),     # unknown derm
    ])
    rows = history.image_matrix_history(evaluations, derms).orderBy("validFrom").collect()
    assert [(r.evaluationId, r.diagnosis) for r in rows] == [(5, "A"), (7, "NEP")]
    assert rows[0].validTo == rows[1].validFrom and rows[1].validTo is None


def test_columns_come_and_go(spark):
    evaluations, derms = tables(spark, [
        (1, 1, "A", "d1", None, at(1)),
        (2, 1, "NEP", "d1", None, at(3)),       # takes the last use of scales away
        (3, 2, "A", "d1", None, at(6)),         # and back
        (4, 3, "A", "d2", None, at(6, 1)),
        (5, 3, "B", "d2", None, at(6, 2)),      # replaced within the day: crusts never show
    ])
    marks = spark.createDataFrame([(1, "Scales", True), (3, "SCALES", None), (4, "Crusts", True)], "evaluationId long, name string, selected boolean")
    reasons = spark.createDataFrame([(2, "blurry")], "evaluationId long, unfitReason string")
    rows = history.matrix_column_drift(Inputs(derms, evaluations, marks, reasons)).collect()
    assert {(r.day.day, r.change, r.columnName) for r in rows} == {
        (1, "appeared", "Amy_evaluationId"), (1, "appeared", "Amy_diagnosis"), (1, "appeared", "Amy_scales"),
        (3, "disappeared", "Amy_scales"), (3, "appeared", "Amy_blurry"),
        (6, "appeared", "Amy_scales"), (6, "appeared", "Bo_evaluationId"), (6, "appeared", "Bo_diagnosis"),
    }
    assert len(rows) == 8


def test_months_stand_alone(spark):
    given = [("A", "A"), ("A", "B"), ("B", "B"), ("B", "B")]
    rows = [(10 * k + d, k, code, f"d{d + 1}", at(5), at(9)) for k, pair in enumerate(given) for d, code in enumerate(pair)]
    rows += [(90, 0, "B", "d1", at(5, month=4), at(9, month=4)), (91, 0, "A", "d2", at(6, month=4), at(9, month=4))]
    march, april = agreement.derm_agreement_trend(*tables(spark, rows)).orderBy("month").collect()
    # d1: A A B B, d2: A B B B; by chance 2*1 + 2*3 = 8 of 16
    assert (march.images, march.agreed, march.agreement, march.expected, march.kappa) == (4, 3, 0.75, 0.5, 0.5)
    assert (april.month.month, april.images, april.agreed, april.kappa) == (4, 1, 0, 0.0)


def test_confused_diagnoses(spark):
    rows = [(1, 1, "A", "d1"), (2, 1, "B", "d2"), (3, 2, "A", "d1"), (4, 2, "A", "d2"), (5, 3, "B", "d1"), (6, 4, "B", "d1"), (7, 4, "NEP", "d2")]
    found = agreement.diagnosis_confusion(*tables(spark, [(*r, None, None) for r in rows])).collect()
    # images 3 and 4 have a single diagnosing derm and don't count
    assert [tuple(r) for r in found] == [("A", "B", 1, 1, 2, 0.5)]
