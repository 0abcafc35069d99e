"""Strict daily batches: all of a day or nothing of it (file contents made up for the tests)."""

import datetime as dt
import os

import pytest

from dermatrix.plans import nightly_load
from dermatrix.schemas import UPLOAD_KIND_RECORDS
from dermatrix.sources import batches

LINES = "fileName string, lineNo int, line string, arrivedAt timestamp"
KINDS = list(UPLOAD_KIND_RECORDS)


def lines(spark, files):
    rows = []
    for name, (day, text) in files.items():
        arrived = dt.datetime(2026, 3, day, 23, 30, tzinfo=dt.timezone.utc)
        rows += [(f"uploads/{name}", i, line, arrived + dt.timedelta(hours=i > 1)) for i, line in enumerate(["header", *text], start=1)]
    return spark.createDataFrame(rows, LINES)


def sound(day):
    return {
        f"evaluations/{day}.csv": (day, ["1,2,L40.0,derm-1", "1,2,L40.0,derm-1", ",,,"]),
        f"clinicalCharacteristics/{day}.csv": (day, ["1,Scales,true"]),
        f"unfitReasons/{day}.csv": (day, []),
        f"derms/{day}.csv": (day, ["derm-1,A"]),
    }


def stored(spark, store):
    found = {}
    for kind in KINDS:
        for r in batches.read_batches(spark, store, kind, nightly_load.stored_record(kind)).collect():
            found.setdefault(r.batch, []).append((kind, *r[:-1]))
    return found


def test_one_malformed_line_keeps_its_whole_day_out(spark, scratch):
    store = os.path.join(scratch, "store")
    refused = {**sound(2), "derms/z.csv": (2, ["derm-2,B", "derm-3"]), "derms/y.csv": (2, ["derm-2,B", "derm-3,C,", "x"])}
    report = {r.day.day: r for r in nightly_load.strict_nightly_load(lines(spark, {**sound(1), **refused}), store).collect()}
    assert tuple(report[1])[1:] == (4, 5, False, None, None, 1, 3, 1, 0)
    assert tuple(report[2])[1:] == (6, 10, True, "uploads/derms/y.csv", 3, 0, 0, 0, 0)
    assert set(stored(spark, store)) == {"2026-03-01"}
    # The files come again without fault: only the missing day is loaded.
    again = nightly_load.strict_nightly_load(lines(spark, {**sound(1), **sound(2)}), store)
    assert [tuple(r)[1:] for r in again.orderBy("day").collect()] == [(4, 5, False, None, None, 1, 3, 1, 0)] * 2
    assert {day: len(rows) for day, rows in stored(spark, store).items()} == {"2026-03-01": 5, "2026-03-02": 5}


def test_a_load_that_stops_halfway_publishes_nothing(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "store")
    data, rows = lines(spark, sound(1)), nightly_load._rows

    def failing(lines, kind, accepted):
        found = rows(lines, kind, accepted)
        return found.selectExpr("*", "raise_error('disk full') AS x") if kind == KINDS[-1] else found.union(found.limit(0))

    monkeypatch.setattr(nightly_load, "_rows", failing)
    last = sound(1) | {f"{KINDS[-1]}/more.csv": (1, ["1,blurry"])}
    with pytest.raises(Exception, match="disk full"):
        nightly_load.strict_nightly_load(lines(spark, last), store)
    assert os.path.exists(os.path.join(store, KINDS[0])) and stored(spark, store) == {}
    monkeypatch.undo()
    nightly_load.strict_nightly_load(data, store)
    assert len(stored(spark, store)["2026-03-01"]) == 5


def test_long_files_are_joined_in_sections(spark, scratch, monkeypatch):
    monkeypatch.setattr(nightly_load, "SECTION_LINES", 3)
    report = nightly_load.strict_nightly_load(lines(spark, {"derms/a.csv": (1, [f"d{i},N" for i in range(20)])}), os.path.join(scratch, "s"))
    assert report.first().derms == 20
