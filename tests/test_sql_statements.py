"""Every job that has a SQL statement of its result returns the same rows as it."""

import os

import pytest
from helpers import assert_same_rows, duckdb_rows, sf_dir

from dermatrix import sql_statements
from dermatrix.plans import jobs

SCALE = os.environ.get("SQL_STATEMENT_SCALE", "sf0.001")


@pytest.mark.parametrize("name", sorted(sql_statements.sql_files()))
def test_job_matches_sql_statements(spark, name):
    folder = sf_dir(SCALE)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_rows(sql_statements.load(name), folder)
    assert_same_rows(got, want)
