"""Incremental maintenance of the clean table and the snapshot panel.

Clean table: each run appends the lines loaded after the stored high-water
mark, up to the newest load time it sees. The batch is written to a private
folder and moved into place under a name that carries its mark, so the
append and the new mark commit in one step: a run that stops before the
move leaves no trace, and a rerun after it finds the mark and appends
nothing twice.

Panel: after a load batch only the snapshot dates whose windows the new
lines touch, and dates new to the calendar, are recomputed. The result is
written as a new panel version: recomputed dates from the new rows, other
dates carried over unchanged, dates that left the calendar left out.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.dates import ntz_literal
from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar, lines_by_window
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.snapshots import snapshot_facts
from rebuy.plans.jobs import SNAPSHOT_EXTRA, read_snapshots, write_snapshots
from rebuy.plans.workspace import publish, table_exists
from rebuy.schema import CLEAN_COLUMNS, HORIZON_DAYS, LOOKBACK_DAYS, PANEL_COLUMNS

_BATCH = re.compile(r"^loaded-until-(\d{8}T\d{12})$")
_STAMP = "%Y%m%dT%H%M%S%f"


def _stamp(ts: dt.datetime) -> str:
    return ts.strftime(_STAMP)


def _list_dirs(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]


def committed_batches(spark: SparkSession, clean_dir: str) -> list[tuple[dt.datetime, str]]:
    """(mark, folder) of every committed append, oldest first."""
    out = []
    for name in _list_dirs(spark, clean_dir):
        m = _BATCH.match(name)
        if m and table_exists(spark, f"{clean_dir}/{name}"):
            out.append((dt.datetime.strptime(m.group(1), _STAMP), f"{clean_dir}/{name}"))
    return sorted(out)


def high_water_mark(spark: SparkSession, clean_dir: str) -> dt.datetime | None:
    batches = committed_batches(spark, clean_dir)
    return batches[-1][0] if batches else None


def append_new_lines(
    spark: SparkSession, raw: DataFrame, clean_dir: str, up_to: dt.datetime | None = None
) -> DataFrame:
    """Append clean rows of lines with mark < loaded_at <= H; returns those rows.

    H is ``up_to`` or else the newest ``loaded_at`` in ``raw``.
    """
    mark = high_water_mark(spark, clean_dir)
    if up_to is None:
        up_to = raw.agg(F.max("loaded_at")).collect()[0][0]
    empty = spark.createDataFrame([], clean_lines(raw).schema).select(*CLEAN_COLUMNS)
    if up_to is None or (mark is not None and up_to <= mark):
        return empty
    window = F.col("loaded_at") <= ntz_literal(up_to)
    if mark is not None:
        window = window & (F.col("loaded_at") > ntz_literal(mark))
    batch = clean_lines(raw.where(window))
    target = f"{clean_dir}/loaded-until-{_stamp(up_to)}"
    publish(spark, lambda staging: batch.write.mode("overwrite").parquet(staging), target)
    return spark.read.parquet(target).select(*CLEAN_COLUMNS)


def read_clean_table(spark: SparkSession, clean_dir: str) -> DataFrame:
    """All committed appends as one clean table."""
    paths = [p for _, p in committed_batches(spark, clean_dir)]
    if not paths:
        raise FileNotFoundError(f"no committed batch under {clean_dir}")
    return spark.read.parquet(*paths).select(*CLEAN_COLUMNS)


def default_bounds(raw: DataFrame, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """B = newest load time, A = B minus ``days``."""
    b = raw.agg(F.max("loaded_at")).collect()[0][0]
    return b - dt.timedelta(days=days), b


def loaded_by(clean: DataFrame, bound: dt.datetime) -> DataFrame:
    return clean.where(F.col("loaded_at") <= ntz_literal(bound))


def affected_cutoffs(
    clean: DataFrame,
    after: dt.datetime,
    until: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Calendar dates (as of ``until``) whose windows hold newly loaded lines."""
    calendar = collect_cutoffs(cutoff_calendar(loaded_by(clean, until), lookback_days, horizon_days))
    new = clean.where((F.col("loaded_at") > ntz_literal(after)) & (F.col("loaded_at") <= ntz_literal(until)))
    paired = lines_by_window(new.select("CustomerID", "InvoiceDate"), calendar, lookback_days, horizon_days)
    return paired.groupBy("Cutoff_Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("New_Lines"),
        F.count_distinct("CustomerID").cast("bigint").alias("New_Customers"),
    )


def refresh_panel(
    spark: SparkSession,
    clean: DataFrame,
    panel_dir: str,
    after: dt.datetime,
    until: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Bring the latest panel version up to the lines loaded by ``until``.

    Lines count as new from the stored version's own load time on, so a missed
    batch is caught up; ``after`` only matters without a stored version.
    Returns the new version's rows.
    """
    current = latest_panel_version(spark, panel_dir)
    if current is not None:
        after = current[0]
        if until < after:
            raise ValueError(f"the stored panel already holds lines loaded by {after}, later than {until}")
    target = f"{panel_dir}/as-of-{_stamp(until)}"
    if current is not None and current[1] == target:
        return read_snapshots(spark, target)
    base = loaded_by(clean, until)
    calendar = collect_cutoffs(cutoff_calendar(base, lookback_days, horizon_days))
    old = read_snapshots(spark, current[1]) if current else None
    old_dates = (
        {r[0] for r in old.select("Cutoff_Date").distinct().collect()} if old is not None else set()
    )
    touched = {r[0] for r in affected_cutoffs(clean, after, until, lookback_days, horizon_days).collect()}
    recompute = sorted((touched | (set(calendar) - old_dates)) & set(calendar))
    keep = sorted(set(calendar) - set(recompute))
    parts = []
    if recompute:
        parts.append(snapshot_facts(base, recompute, lookback_days, horizon_days).select(*PANEL_COLUMNS, *SNAPSHOT_EXTRA))
    if keep and old is not None:
        parts.append(old.where(F.col("Cutoff_Date").isin(keep)))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    write_snapshots(merged, target)
    return read_snapshots(spark, target)


def start_panel(spark: SparkSession, clean: DataFrame, panel_dir: str, until: dt.datetime) -> DataFrame:
    """First panel version, built in full from lines loaded by ``until``."""
    target = f"{panel_dir}/as-of-{_stamp(until)}"
    if not table_exists(spark, target):
        base = loaded_by(clean, until)
        write_snapshots(snapshot_facts(base, collect_cutoffs(cutoff_calendar(base))), target)
    return read_snapshots(spark, target)


def latest_panel_version(spark: SparkSession, panel_dir: str) -> tuple[dt.datetime, str] | None:
    versions = []
    for name in _list_dirs(spark, panel_dir):
        m = re.match(r"^as-of-(\d{8}T\d{12})$", name)
        if m and table_exists(spark, f"{panel_dir}/{name}"):
            versions.append((dt.datetime.strptime(m.group(1), _STAMP), f"{panel_dir}/{name}"))
    return max(versions) if versions else None

