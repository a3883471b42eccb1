"""Batch jobs that read sources, run operators and write tables.

Each job is idempotent: it writes with overwrite semantics and reuses an
existing table unless forced, as a team rerunning a stage expects. Written
tables are read back before use, which also cuts long lineages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar
from rebuy.operators.cleaning import clean_lines, parse_text_lines, quarantined_text_lines, typed_text_lines
from rebuy.operators.snapshots import snapshot_facts
from rebuy.plans.workspace import publish, table_exists
from rebuy.schema import HORIZON_DAYS, LOOKBACK_DAYS, PANEL_COLUMNS
from rebuy.sources.csv_files import read_invoice_files
from rebuy.sources.invoices import read_invoice_lines, read_text_export

SNAPSHOT_EXTRA = ["First_Purchase_Date", "Last_Purchase_Date", "First_Label_Time"]

PANEL_DDL = (
    "CustomerID bigint, Cutoff_Month int, Recency bigint, Frequency bigint, Net_Monetary double, "
    "Gross_Monetary double, Gross_Quantity bigint, Unique_Products bigint, Avg_Basket_Size double, "
    "Mean_Quantity_Per_Invoice double, Mean_Spend_Per_Invoice double, Diversity_Score double, "
    "Purchase_Interval_Mean double, Purchase_Interval_Std double, Recency_vs_Cadence double, "
    "Freq_Last_60D bigint, Freq_Last_90D bigint, Spend_Last_60D double, Spend_Last_90D double, "
    "Lifetime_Days bigint, Customer_Age_Ratio double, Target int, First_Purchase_Date timestamp_ntz, "
    "Last_Purchase_Date timestamp_ntz, First_Label_Time timestamp_ntz, Cutoff_Date date"
)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write a Parquet table.

    A new table is staged and moved into place, so concurrent runs never mix
    files; ``replace`` overwrites an existing table in place instead.
    """

    def write(target: str) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    if replace or not table_exists(df.sparkSession, path):
        if replace:
            write(path)
        elif not publish(df.sparkSession, write, path) and not table_exists(df.sparkSession, path):
            raise RuntimeError(f"could not move the finished table to {path}")


def clean_job(
    spark: SparkSession, raw_path: str, clean_path: str, force: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Read raw shop lines by schema, clean them and write the clean table.

    Skips the work when the clean table exists, unless ``force``.
    """
    if force or not table_exists(spark, clean_path):
        write_table(clean_lines(read_invoice_lines(spark, raw_path, fmt)), clean_path, replace=force)
    return spark.read.parquet(clean_path)


def text_ingest_job(
    spark: SparkSession,
    text_path: str,
    typed_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
    force: bool = False,
) -> DataFrame:
    """Type the web-shop export; bad rows go to a quarantine table with their text.

    Both tables come from one parse of the export, so every source row lands
    in exactly one of them. Existing tables are reused unless ``force``.
    """
    if force or not (table_exists(spark, typed_path) and table_exists(spark, quarantine_path)):
        parsed = parse_text_lines(read_text_export(spark, text_path, fmt))
        write_table(quarantined_text_lines(parsed), quarantine_path, replace=force)
        write_table(typed_text_lines(parsed), typed_path, replace=force)
    return spark.read.parquet(typed_path)


def csv_import_job(
    spark: SparkSession, paths: list[str], clean_path: str, quarantine_path: str, force: bool = False
) -> DataFrame:
    """Read headered invoice files, set rows that do not parse aside, and write one clean table.

    The quarantine table keeps a bad row's original text and the names of the
    columns that failed. Empty codes, descriptions and countries become ``nan``.
    Existing tables are reused unless ``force``.
    """
    if force or not (table_exists(spark, clean_path) and table_exists(spark, quarantine_path)):
        parsed = parse_text_lines(read_invoice_files(spark, paths))
        write_table(quarantined_text_lines(parsed), quarantine_path, replace=force)
        texts = {c: F.coalesce(F.nullif(c, F.lit("")), F.lit("nan")) for c in ("InvoiceNo", "StockCode", "Description", "Country")}
        lines = clean_lines(typed_text_lines(parsed).withColumns(texts))
        write_table(lines.drop("loaded_at"), clean_path, replace=force)
    return spark.read.parquet(clean_path)


def snapshot_job(
    spark: SparkSession,
    clean_path: str,
    panel_path: str,
    raw_path: str | None = None,
    force: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the snapshot panel at every calendar cutoff and write it by date.

    Builds the clean table first when it is missing (from ``raw_path``) and
    reuses an existing panel unless ``force``. The table holds the 23 panel
    columns plus first and last purchase times and the first label time.
    """
    if force or not table_exists(spark, panel_path):
        if not table_exists(spark, clean_path):
            if raw_path is None:
                raise FileNotFoundError(f"no clean table at {clean_path} and no raw lines to build it")
            clean_job(spark, raw_path, clean_path)
        clean = spark.read.parquet(clean_path)
        cutoffs = collect_cutoffs(cutoff_calendar(clean, lookback_days, horizon_days))
        facts = snapshot_facts(clean, cutoffs, lookback_days, horizon_days)
        write_snapshots(facts, panel_path, replace=force)
    return read_snapshots(spark, panel_path)


def write_snapshots(facts: DataFrame, path: str, replace: bool = False) -> None:
    """Write snapshot rows partitioned by cutoff.

    Rows are range-partitioned on (Cutoff_Date, CustomerID), so each task
    writes one contiguous slice into one or two date folders instead of a
    small file into every date.
    """
    out = facts.select(*PANEL_COLUMNS, *SNAPSHOT_EXTRA).repartitionByRange("Cutoff_Date", "CustomerID")
    write_table(out, path, ["Cutoff_Date"], replace=replace)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot rows with ``Cutoff_Date`` typed as a date."""
    return spark.read.schema(PANEL_DDL).parquet(path).select(*PANEL_COLUMNS, *SNAPSHOT_EXTRA)


def panel_of(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*PANEL_COLUMNS)


def snapshots_at(
    clean: DataFrame,
    dates: list[dt.date],
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Snapshot rows at arbitrary dates, whether or not they are calendar cutoffs."""
    return snapshot_facts(clean, sorted(set(dates)), lookback_days, horizon_days).select(
        *PANEL_COLUMNS, *SNAPSHOT_EXTRA
    )


def distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Distinct dates of a column (a short list: one per snapshot date)."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
