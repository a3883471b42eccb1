"""Report sinks: small summary tables as CSV files with a header row.

Summaries (leaderboards, per-cutoff metrics, importances, segment tables)
have one row per model, rule, date or segment, so writing each as a single
CSV file is cheap. Large tables such as predictions stay Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a summary table as one CSV file with a header, replacing an older one."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_csv_report(spark, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)
