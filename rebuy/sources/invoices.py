"""Readers for invoice-line tables and delivered model scores.

Every reader names its columns and types up front and fails when the source
lacks a required column, instead of letting a missing column turn into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.schema import LANDED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, TEXT_SCHEMA


class MissingColumnsError(ValueError):
    """The source lacks columns the job needs."""


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(columns: list[str], present: list[str], source: str) -> None:
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")


def _typed(name: str, kind: str) -> Column:
    """A text column read as ``kind``; whole numbers may have a decimal point."""
    if kind == "bigint":
        return F.expr(f"try_cast(CASE WHEN trim({name}) RLIKE '^[+-]?[0-9]+([.]0*)?$' THEN split(trim({name}), '[.]')[0] END AS bigint) AS {name}")
    return F.expr(f"try_cast({name} AS {kind}) AS {name}")


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw shop invoice lines with the eight source columns and ``loaded_at``.

    Parquet and CSV (with a header) are accepted. CSV columns are found by
    their names, in any order, and a customer may be written as ``17850.0``; a
    value that cannot be read is null (``read_text_export`` and its job keep such
    rows apart instead). ``loaded_at`` is optional: sources without it (such as
    exports) get a null load time.
    """
    if fmt == "parquet":
        present = spark.read.parquet(path).columns
        require_columns(RAW_COLUMNS, present, path)
        schema = LANDED_SCHEMA if "loaded_at" in present else RAW_SCHEMA
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        text = spark.read.option("header", True).csv(path)
        require_columns(RAW_COLUMNS, text.columns, path)
        schema = LANDED_SCHEMA if "loaded_at" in text.columns else RAW_SCHEMA
        df = text.select(*[_typed(f.name, f.dataType.simpleString()) for f in schema.fields])
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if "loaded_at" not in df.columns:
        df = df.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    return df.select(*RAW_COLUMNS, "loaded_at")


def read_text_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The web-shop export with its eight columns read as text."""
    if fmt == "parquet":
        require_columns(RAW_COLUMNS, spark.read.parquet(path).columns, path)
        df = spark.read.schema(TEXT_SCHEMA).parquet(path)
    elif fmt == "csv":
        require_columns(RAW_COLUMNS, spark.read.option("header", True).csv(path).columns, path)
        df = spark.read.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*RAW_COLUMNS)


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Purchase probabilities delivered by scoring models."""
    cols = ["CustomerID", "Cutoff_Date", "Model", "Purchase_Probability", "scored_at"]
    require_columns(cols, spark.read.parquet(path).columns, path)
    return spark.read.parquet(path).select(
        F.col("CustomerID").cast("bigint"),
        F.col("Cutoff_Date").cast("date"),
        F.col("Model").cast("string"),
        F.col("Purchase_Probability").cast("double"),
        F.col("scored_at").cast("timestamp_ntz"),
    )
