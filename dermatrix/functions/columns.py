"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from dermatrix.schemas import NEP


def is_nep(diagnosis: Column | str = "diagnosis") -> Column:
    """True only for the exact text 'NEP'; null, 'nep' and 'NEP ' give false, never null."""
    col = F.col(diagnosis) if isinstance(diagnosis, str) else diagnosis
    return col.eqNullSafe(F.lit(NEP))


def is_diagnosed(diagnosis: Column | str = "diagnosis") -> Column:
    """Every evaluation that is not exactly 'NEP', a null diagnosis included."""
    return ~is_nep(diagnosis)


def has_code(diagnosis: Column | str = "diagnosis") -> Column:
    """A non-null diagnosis other than exactly 'NEP'."""
    col = F.col(diagnosis) if isinstance(diagnosis, str) else diagnosis
    return col.isNotNull() & ~is_nep(col)


def attribute_name(raw: Column | str) -> Column:
    """Attribute name of a characteristic or unfit reason: its Unicode lower case."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.lower(col)


def bool_text(col: Column) -> Column:
    """'true' / 'false' / null."""
    return col.cast("string")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def needs_quoting(name: Column) -> Column:
    """True when a text holds anything but ASCII letters, digits and underscore."""
    return F.coalesce(name.rlike("[^A-Za-z0-9_]"), F.lit(False))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86_400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / F.lit(3_600)) * F.lit(3_600))


def utc_instant(year: int, month: int, day: int) -> Column:
    """Midnight UTC of a calendar date as a timestamp literal."""
    return F.timestamp_seconds(F.lit(calendar.timegm((year, month, day, 0, 0, 0))))
