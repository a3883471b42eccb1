"""Snapshot dates and the day grid that maps lines onto them.

A cutoff ``c`` is a calendar date taken at 00:00. Its observation window holds
lines with ``c - lookback <= InvoiceDate <= c`` and its label window lines
with ``c < InvoiceDate <= c + horizon``.

Windows are joined through a day grid: one row per (cutoff, day) for every day
a window touches. Lines join it on their calendar day, an equi-join, and the
exact timestamp bounds are applied after it. The grid's size depends only on
the number of cutoffs and the window lengths, never on the line volume, and it
is broadcast only below a checked row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.dates import midnight, plus_days
from rebuy.schema import HORIZON_DAYS, LOOKBACK_DAYS

# Largest day grid sent to every task; about 24 bytes a row.
BROADCAST_GRID_ROWS = 1_000_000


class NoCutoffError(ValueError):
    """No snapshot date has both a full observation and a full label window."""


def candidate_cutoffs(clean: DataFrame, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Month ends from the first date with a full lookback to the last date with a
    full horizon, plus that last date (even when it precedes the first)."""
    bounds = clean.agg(F.min("InvoiceDate").alias("lo"), F.max("InvoiceDate").alias("hi"))
    ends = bounds.where(F.col("lo").isNotNull()).select(
        F.to_date(plus_days(F.col("lo"), lookback_days)).alias("first"),
        F.to_date(plus_days(F.col("hi"), -horizon_days)).alias("last"),
    )
    first, last = F.col("first"), F.col("last")
    months = F.when(
        F.trunc(first, "MM") <= F.trunc(last, "MM"),
        F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    month_ends = F.filter(F.transform(months, lambda m: F.last_day(m)), lambda d: (d >= first) & (d <= last))
    return ends.select(F.explode(F.array_union(month_ends, F.array(last))).alias("Cutoff_Date")).distinct()


def day_grid(
    cutoffs: DataFrame, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """One row per (Cutoff_Date, day) with ``offset`` = day - cutoff in days."""
    return cutoffs.select(
        "Cutoff_Date", F.explode(F.sequence(F.lit(-lookback_days), F.lit(horizon_days))).alias("offset")
    ).select("Cutoff_Date", F.date_add("Cutoff_Date", F.col("offset")).alias("day"), "offset")


def cutoff_frame(spark: SparkSession, cutoffs: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cutoffs], "Cutoff_Date date")


def within_windows(lines: DataFrame, cutoffs: list[dt.date], lookback_days: int, horizon_days: int) -> DataFrame:
    """Lines from the start of the first window to the end of the last, a filter that reaches the scan."""
    if not cutoffs:
        return lines
    first, last = min(cutoffs) - dt.timedelta(days=lookback_days), max(cutoffs) + dt.timedelta(days=horizon_days)
    return lines.where(F.col("InvoiceDate").between(midnight(F.lit(first)), midnight(F.lit(last))))


def lines_by_window(
    lines: DataFrame,
    cutoffs: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Pair every line with each cutoff whose observation or label window holds it.

    Adds ``Cutoff_Date``, ``offset`` (line day minus cutoff, in days),
    ``at_midnight`` (the line time is 00:00), ``in_obs`` and ``in_label``.
    Cutoffs are midnights, so the timestamp bounds reduce to the day offset
    and the midnight flag: integer work per paired row. A line lands in about
    (lookback + horizon) / 30 monthly cutoffs.
    """
    spark = lines.sparkSession
    grid = day_grid(cutoff_frame(spark, cutoffs), lookback_days, horizon_days)
    grid_rows = len(cutoffs) * (lookback_days + horizon_days + 1)
    if grid_rows <= BROADCAST_GRID_ROWS:
        grid = F.broadcast(grid)
    day = F.to_date("InvoiceDate")
    off = F.col("offset")
    midnight_line = F.col("at_midnight")
    # c - lookback <= ts <= c: any earlier window day, or the cutoff day at 00:00.
    in_obs = (off < 0) | ((off == 0) & midnight_line)
    # c < ts <= c + horizon: after 00:00 on the cutoff day, up to 00:00 on the last day.
    in_label = ((off > 0) | ((off == 0) & ~midnight_line)) & (
        (off < horizon_days) | ((off == horizon_days) & midnight_line)
    )
    return (
        lines.withColumn("day", day)
        .withColumn("at_midnight", F.col("InvoiceDate") == midnight(day))
        .join(grid, "day")
        .withColumn("in_obs", in_obs)
        .withColumn("in_label", in_label)
        .where(F.col("in_obs") | F.col("in_label"))
        .drop("day")
    )


def supported_cutoffs(
    clean: DataFrame,
    candidates: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Candidates with at least one line in each window (returns count too).

    Works on a per-day summary of the lines, so its cost does not grow with
    the number of lines per day.
    """
    days = clean.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.min("InvoiceDate").alias("first_ts"), F.max("InvoiceDate").alias("last_ts")
    )
    grid = day_grid(candidates, lookback_days, horizon_days)
    c_ts = midnight(F.col("Cutoff_Date"))
    has_obs = (F.col("offset") <= 0) & (F.col("first_ts") <= c_ts)
    has_label = (
        (F.col("offset") >= 0)
        & (F.col("last_ts") > c_ts)
        & (F.col("first_ts") <= plus_days(c_ts, horizon_days))
    )
    return (
        grid.join(days, "day")
        .groupBy("Cutoff_Date")
        .agg(F.bool_or(has_obs).alias("obs"), F.bool_or(has_label).alias("label"))
        .where(F.col("obs") & F.col("label"))
        .select("Cutoff_Date")
    )


def cutoff_calendar(
    clean: DataFrame, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Snapshot dates kept for the panel, one row per date."""
    return supported_cutoffs(clean, candidate_cutoffs(clean, lookback_days, horizon_days), lookback_days, horizon_days)


def collect_cutoffs(calendar: DataFrame) -> list[dt.date]:
    """The calendar's dates in order; fails when it is empty.

    A calendar has one row per month of history, so it is small by design.
    """
    dates = sorted(r["Cutoff_Date"] for r in calendar.select("Cutoff_Date").distinct().collect())
    if not dates:
        raise NoCutoffError("no cutoff has lines in both its observation and its label window")
    return dates


def calendar_sql(clean_sql: str, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS) -> str:
    """Reference SQL (DuckDB) for the snapshot dates over the lines of ``clean_sql``."""
    return f"""
WITH clean AS ({clean_sql}),
bounds AS (
  SELECT CAST(min(InvoiceDate) + INTERVAL {lookback_days} DAY AS DATE) AS first,
         CAST(max(InvoiceDate) - INTERVAL {horizon_days} DAY AS DATE) AS last
  FROM clean
),
cands AS (
  SELECT DISTINCT d AS Cutoff_Date FROM (
    SELECT last_day(CAST(m AS DATE)) AS d, first, last
    FROM bounds, unnest(generate_series(CAST(date_trunc('month', first) AS TIMESTAMP),
                                        CAST(date_trunc('month', last) AS TIMESTAMP), INTERVAL 1 MONTH)) AS g(m)
  ) WHERE d BETWEEN first AND last
  UNION SELECT last FROM bounds WHERE last IS NOT NULL
)
SELECT Cutoff_Date FROM cands c
WHERE EXISTS (SELECT 1 FROM clean l WHERE l.InvoiceDate >= CAST(c.Cutoff_Date AS TIMESTAMP) - INTERVAL {lookback_days} DAY
                                      AND l.InvoiceDate <= CAST(c.Cutoff_Date AS TIMESTAMP))
  AND EXISTS (SELECT 1 FROM clean l WHERE l.InvoiceDate > CAST(c.Cutoff_Date AS TIMESTAMP)
                                      AND l.InvoiceDate <= CAST(c.Cutoff_Date AS TIMESTAMP) + INTERVAL {horizon_days} DAY)
"""
