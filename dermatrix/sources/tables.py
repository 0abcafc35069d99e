"""Readers for the stored Parquet tables.

Tables live as ``<folder>/<name>.parquet``. Readers return lazy DataFrames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Inputs(NamedTuple):
    """The four typed tables the matrix is built from."""

    derms: DataFrame
    evaluations: DataFrame
    clinical_characteristics: DataFrame
    unfit_reasons: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        derms=read_table(spark, folder, "derms"),
        evaluations=read_table(spark, folder, "evaluations"),
        clinical_characteristics=read_table(spark, folder, "clinical_characteristics"),
        unfit_reasons=read_table(spark, folder, "unfit_reasons"),
    )
