"""Join helpers.

A side is broadcast only after its size is checked:

* ``checked_broadcast`` reads the optimizer's size estimate of the side. For
  stored tables that is the size of their files, known without running a
  job; a side whose estimate is above the bound, or unknown, is left to a
  shuffle join.
* ``broadcast_if_few`` counts the rows of a side that a job has just stored. Files of
  ids compress so well that their size says little about the memory they take.
* Sides computed at run time (aggregations, filters of parsed text) carry no
  reliable estimate and get no hint: adaptive execution measures them once
  their shuffle stage has run, broadcasts them when they are small, and
  otherwise splits skewed partitions of the shuffle join.
"""

from __future__ import annotations

import math

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Most rows of a stored side of keys broadcast to every executor, some 100 bytes each in memory.
BROADCAST_MAX_ROWS = 500_000

# Most rows a partition gets on average where tables are dealt by key.
ROWS_PER_PARTITION = 1_000_000


def dealt_by(key: str, *tables: DataFrame) -> list[DataFrame]:
    """The tables in equal partitions by key, with more partitions the more rows they have together.

    So the memory of a task that sorts or groups a partition stays the same as the tables
    grow. Small tables keep the session's number of partitions. For stored tables, whose rows
    are counted from file footers.
    """
    wanted = math.ceil(sum(table.count() for table in tables) / ROWS_PER_PARTITION)
    if wanted <= int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return [table.repartition(key) for table in tables]
    return [table.repartition(wanted, key) for table in tables]


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of df, or None when it is not available."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Py4JError:
        return None


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    size = estimated_bytes(df)
    return size is not None and size <= max_bytes


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """df with a broadcast hint if its estimated size is within max_bytes, else df unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def few_rows(stored: DataFrame) -> bool:
    """Whether stored rows are few enough to broadcast; counting Parquet rows reads only file footers."""
    return stored.count() <= BROADCAST_MAX_ROWS


def broadcast_if_few(stored: DataFrame) -> DataFrame:
    """stored with a hint: to broadcast it if it has few rows, else to leave it in its partitions.

    Without the second hint, small files of many rows would still be broadcast.
    """
    return F.broadcast(stored) if few_rows(stored) else stored.hint("merge")


def narrow_to_few(key: str, wanted: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The tables without rows whose key is not in wanted, if wanted has few rows; else the whole tables.

    For tables that are joined to wanted afterwards: they are narrowed before their
    shuffle where a broadcast can do it, and otherwise need no join of their own.
    """
    if not few_rows(wanted):
        return list(tables)
    return [table.join(F.broadcast(wanted), key, "left_semi") for table in tables]
