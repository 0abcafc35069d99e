import pytest


@pytest.fixture()
def frame(spark):
    """Small tables from rows and a schema; extra columns may follow."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
