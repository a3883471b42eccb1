"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later passes and retried tasks see the same rows, and a lost executor
    takes nothing with it. Meant for narrow tables, not for texts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_split(doc_id: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's digits falls in ``fold`` of ``folds``.

    A null id counts as the empty string.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def document_columns(docs: DataFrame) -> DataFrame:
    """The columns of a documents table, in their usual order and types."""
    return docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("bigint").alias("n_chars"))
