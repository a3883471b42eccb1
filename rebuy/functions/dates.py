"""Date and time expressions.

Cutoffs are calendar dates taken at 00:00. Day counts are whole elapsed days,
rounded down, so 60.5 days counts as 60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(date_col: Column) -> Column:
    """The naive timestamp at 00:00 of a date."""
    return date_col.cast("timestamp_ntz")


def half_day(ts: Column) -> Column:
    """Noon of a timestamp's day, or the timestamp itself at 00:00.

    Periods that start and end at midnight treat all timestamps with the same half day alike.
    """
    start = midnight(F.to_date(ts))
    return F.when(ts == start, start).otherwise(F.timestamp_add("HOUR", F.lit(12), start))


def plus_days(ts: Column, days: int | Column) -> Column:
    """A naive timestamp moved by whole days."""
    return F.timestamp_add("DAY", days if isinstance(days, Column) else F.lit(days), ts)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down when end >= start."""
    return F.timestamp_diff("DAY", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive timestamp, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def ntz_literal(ts) -> Column:
    """A naive timestamp literal, independent of the Python process's time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
