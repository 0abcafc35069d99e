"""Streaming jobs resume from their checkpoints without loss or repeats (rows made up for the tests)."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from dermatrix.sources import batches
from dermatrix.streaming import jobs

EV = "id long, imageId long, diagnosis string, dermId string, createdAt timestamp, loadedAt timestamp"


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def deliver(spark, source, name, rows):
    """Write rows as one Parquet file, then move it into the source folder whole."""
    staging = os.path.join(tempfile.mkdtemp(prefix="delivery-"), "rows")
    spark.createDataFrame(rows, EV).coalesce(1).write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.rename(part, os.path.join(source, f"{name}.parquet"))


def test_dedup_resumes_without_repeats(spark, scratch):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = [(1, 10, "L40.0", "derm-1", ts(1), ts(1, 2)), (1, 10, "L40.0", "derm-1", ts(1), ts(1, 2)),
             (2, 11, "NEP", "derm-2", ts(1), ts(1, 3))]
    deliver(spark, source, "d1", first)
    assert sorted(r.id for r in jobs.run_evaluation_dedup(spark, source, out, ckpt).collect()) == [1, 2]
    second = [(2, 11, "NEP", "derm-2", ts(1), ts(1, 3)), (3, 12, None, "derm-1", None, ts(2, 1))]
    deliver(spark, source, "d2", second)
    result = jobs.run_evaluation_dedup(spark, source, out, ckpt).collect()
    assert sorted(r.id for r in result) == [1, 2, 3]


def test_matrix_long_keeps_highest_id_even_when_late(spark, scratch):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    derms = spark.createDataFrame([("derm-1", "A"), ("derm-2", "B")], "id string, name string")
    cc = spark.createDataFrame([(5, "Scales", True), (7, "Crusts", False), (3, "Scales", False)], "evaluationId long, name string, selected boolean")
    ur = spark.createDataFrame([(8, "Blurry")], "evaluationId long, unfitReason string")
    deliver(spark, source, "d1", [(5, 1, "L40.0", "derm-1", ts(1), ts(1, 1)), (8, 2, "NEP", "derm-2", ts(1), ts(1, 1))])
    jobs.run_matrix_long(spark, source, derms, cc, ur, out, ckpt)
    deliver(spark, source, "d2", [(3, 1, "L10.0", "derm-1", ts(1), ts(2, 1)), (7, 1, "L20.0", "derm-1", ts(1), ts(2, 1)),
                                  (9, 1, "L30.0", "DERM-1", ts(1), ts(2, 1))])
    rows = jobs.run_matrix_long(spark, source, derms, cc, ur, out, ckpt).collect()
    got = sorted((r.imageId, r.dermId, r.evaluationId, r.kind, r.attribute, r.value) for r in rows)
    assert got == [(1, "derm-1", 7, "characteristic", "crusts", False), (2, "derm-2", 8, "unfit_reason", "blurry", True)]
    jobs.compact_matrix_long(spark, out)
    assert list(batches.published(spark, out)) == ["000000000001~"]
    again = jobs.run_matrix_long(spark, source, derms, cc, ur, out, ckpt).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


@pytest.mark.parametrize("moment", ["while rows are written", "before the marker", "after the marker"])
def test_a_crash_loses_and_repeats_nothing(spark, scratch, monkeypatch, moment):
    source, out, ckpt = (os.path.join(scratch, name) for name in ("source", "out", "ckpt"))
    deliver(spark, source, "d1", [(1, 1, "L1", "derm-1", ts(1, 5), ts(1, 6)), (2, 1, "NEP", "derm-1", ts(1, 5), ts(1, 6))])
    jobs.run_hourly_counts(spark, source, out, ckpt)
    deliver(spark, source, "d2", [(3, 1, "L1", "derm-1", ts(1, 5), ts(2, 6)), (4, 1, "L1", "derm-2", ts(1, 5), ts(2, 6))])
    publish, place = batches.publish, batches._file_system

    def crashing(session, store, tables, names, repeat=False):
        if moment == "while rows are written":
            tables = {name: rows.selectExpr("* except(nep)", "raise_error('crash') AS nep") for name, rows in tables.items()}
        found = publish(session, store, tables, names, repeat)
        raise RuntimeError(f"crash after {found}")

    def no_marker(session, path):
        if "/_published/" in path:
            raise RuntimeError("crash")
        return place(session, path)

    monkeypatch.setattr(jobs, "publish", crashing)
    if moment == "before the marker":
        monkeypatch.setattr(batches, "_file_system", no_marker)
    with pytest.raises(Exception, match="crash"):
        jobs.run_hourly_counts(spark, source, out, ckpt)
    monkeypatch.undo()
    rows = {(r.dermId, r.evaluations, r.nep) for r in jobs.run_hourly_counts(spark, source, out, ckpt).collect()}
    assert rows == {("derm-1", 3, 1), ("derm-2", 1, 0)}


def test_late_rows_are_dropped_once_their_hour_is_final(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, name) for name in ("source", "out", "ckpt"))
    deliver(spark, source, "d1", [(1, 1, "L1", "derm-1", ts(1, 5), ts(1, 6)), (2, 1, "L1", "derm-1", ts(4, 5), ts(4, 6))])
    jobs.run_hourly_counts_watermark(spark, source, out, ckpt)
    deliver(spark, source, "d2", [(3, 1, "L1", "derm-1", ts(1, 5), ts(5, 6)), (4, 1, "L1", "derm-1", ts(9, 5), ts(9, 6))])
    rows = jobs.run_hourly_counts_watermark(spark, source, out, ckpt).collect()
    assert {(r.hour, r.evaluations) for r in rows} == {(ts(1, 5), 1), (ts(4, 5), 1)}


def test_hourly_counts_update_late_hours(spark, scratch):
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    deliver(spark, source, "d1", [(1, 1, "NEP", "derm-1", ts(1, 5), ts(1, 6)), (2, 2, "L1", "derm-1", ts(1, 5), ts(1, 6))])
    jobs.run_hourly_counts(spark, source, out, ckpt)
    deliver(spark, source, "d2", [(3, 3, "NEP", "derm-1", ts(1, 5), ts(9, 1)), (2, 2, "L1", "derm-1", ts(1, 5), ts(1, 6)),
                                  (4, 4, "L1", "derm-1", ts(9, 0), ts(9, 1))])
    rows = {(r.dermId, r.hour): (r.evaluations, r.nep) for r in jobs.run_hourly_counts(spark, source, out, ckpt).collect()}
    assert rows == {("derm-1", ts(1, 5)): (3, 2), ("derm-1", ts(9, 0)): (1, 0)}
