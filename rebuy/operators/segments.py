"""Lifecycle segments and per-cutoff panel summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lifecycle_segment(frequency: Column, recency: Column) -> Column:
    """First match wins: one-time buyers (returns-only customers included),
    recently active, dormant, otherwise established."""
    return (
        F.when(frequency <= 1, F.lit("New_or_One_Time"))
        .when(recency <= 30, F.lit("Recently_Active"))
        .when(recency > 90, F.lit("Dormant"))
        .otherwise(F.lit("Established"))
    )


def with_segment(panel: DataFrame) -> DataFrame:
    return panel.withColumn("Segment", lifecycle_segment(F.col("Frequency"), F.col("Recency")))


def segment_repeat_rate(panel: DataFrame) -> DataFrame:
    """Share of each lifecycle segment that bought again, per cutoff."""
    return (
        with_segment(panel)
        .groupBy("Cutoff_Date", "Segment")
        .agg(F.count(F.lit(1)).alias("Customers"), F.sum("Target").alias("Repeaters"))
        .select(
            "Cutoff_Date",
            "Segment",
            F.col("Customers").cast("bigint"),
            F.col("Repeaters").cast("bigint"),
            (F.col("Repeaters") / F.col("Customers")).cast("double").alias("Repeat_Rate"),
        )
    )


def snapshot_profile(panel: DataFrame) -> DataFrame:
    """Rows, label rate and rows without any purchase at each cutoff."""
    return panel.groupBy("Cutoff_Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("Customers"),
        F.avg(F.col("Target").cast("double")).alias("Target_Rate"),
        F.count_if(F.col("Frequency") == 0).cast("bigint").alias("Zero_Frequency"),
    )


ABSENT = "Absent"


def segment_transitions(panel: DataFrame) -> DataFrame:
    """Customers moving from each segment at one cutoff to each segment at the next.

    A customer without a snapshot row on one side counts as ``Absent`` there
    (dropped out, or newly active). Both sides are keyed by customer and date
    pair, so the outer join is an equi-join on unique keys.
    """
    dates = panel.select("Cutoff_Date").distinct()
    # One row per snapshot date: ordering them needs no partitioning.
    order = Window.orderBy("Cutoff_Date")
    pairs = dates.select(
        F.col("Cutoff_Date").alias("From_Cutoff"), F.lead("Cutoff_Date").over(order).alias("To_Cutoff")
    ).where(F.col("To_Cutoff").isNotNull())
    seg = with_segment(panel).select("CustomerID", "Cutoff_Date", "Segment")
    before = seg.join(F.broadcast(pairs), seg.Cutoff_Date == pairs.From_Cutoff).select(
        "CustomerID", "From_Cutoff", "To_Cutoff", F.col("Segment").alias("From_Segment")
    )
    after = seg.join(F.broadcast(pairs), seg.Cutoff_Date == pairs.To_Cutoff).select(
        "CustomerID", "From_Cutoff", "To_Cutoff", F.col("Segment").alias("To_Segment")
    )
    moves = before.join(after, ["CustomerID", "From_Cutoff", "To_Cutoff"], "full_outer")
    return moves.groupBy(
        "From_Cutoff",
        "To_Cutoff",
        F.coalesce(F.col("From_Segment"), F.lit(ABSENT)).alias("From_Segment"),
        F.coalesce(F.col("To_Segment"), F.lit(ABSENT)).alias("To_Segment"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("Customers"))
