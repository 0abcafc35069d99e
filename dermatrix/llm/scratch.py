"""Workers and intermediate tables of a job; the tables go to the folder that all executors share."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dermatrix.session import scratch_path


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession, limit: str = "4m") -> None:
    """Settings for Python workers that handle texts; call it before the first of them starts.

    Bounds the bytes that travel to a worker at once, unless the session has a limit of its
    own: by default only their number is bounded, and ten thousand long texts fill a worker's
    memory. In a local session the workers also learn where this package lies; on a cluster
    it is shipped with --py-files. Workers started under another environment can't be
    reused, and idle ones would keep their memory beside the new ones.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, limit)
    if spark.sparkContext.master.startswith("local"):
        paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
        if _ROOT not in paths:
            spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in [_ROOT, *paths] if p)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """df as a Parquet table in the shared checkpoint folder: computed once, safe if an executor is lost.

    The files stay until whoever owns spark.checkpoint.dir clears it.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
