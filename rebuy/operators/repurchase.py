"""How the share of customers who bought again grows day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import midnight, whole_days
from rebuy.operators.segments import with_segment
from rebuy.operators.snapshots import is_label_line


def next_purchases(clean: DataFrame, panel: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Panel rows with ``Next_Purchase``, the customer's first repeat purchase after the cutoff, however late.

    Purchases are reduced to the first one after each cutoff and before the next,
    so even the largest account has no more rows than there are cutoffs.
    """
    dates = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    latest_before = F.array_max(F.filter(dates, lambda c: midnight(c) < F.col("InvoiceDate")))
    firsts = (
        clean.where(is_label_line(F.col("InvoiceNo"), F.col("Quantity")))
        .groupBy("CustomerID", latest_before.alias("Cutoff_Date"))
        .agg(F.min("InvoiceDate").alias("first"))
        .where("Cutoff_Date IS NOT NULL")
    )
    onwards = Window.partitionBy("CustomerID").orderBy("Cutoff_Date").rowsBetween(0, Window.unboundedFollowing)
    both = panel.withColumn("in_panel", F.lit(True)).join(firsts, ["CustomerID", "Cutoff_Date"], "full")
    return both.withColumn("Next_Purchase", F.min("first").over(onwards)).where("in_panel").drop("in_panel", "first")


def repurchase_curve(clean: DataFrame, panel: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Share of each lifecycle segment that bought again by each day after the cutoff.

    Customers who have not bought yet count as long as they were followed (the
    Kaplan-Meier estimate), so recent cutoffs add to the early days only.
    """
    rows = with_segment(panel.select("CustomerID", "Cutoff_Date", "Frequency", "Recency"))
    end = clean.agg(F.max("InvoiceDate").alias("end"))
    start = midnight(F.col("Cutoff_Date"))
    followed = next_purchases(clean, rows, cutoffs).join(F.broadcast(end)).select(
        "Segment",
        F.col("Next_Purchase").isNotNull().alias("bought"),
        whole_days(start, F.coalesce("Next_Purchase", "end")).cast("int").alias("Day"),
    )
    # From here on there is one row per segment and day at most.
    leaving = followed.groupBy("Segment", "Day").agg(F.count(F.lit(1)).alias("left"), F.count_if("bought").alias("Bought"))
    days = leaving.groupBy("Segment").agg(F.max("Day").alias("last"))
    grid = days.select("Segment", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("Day"))
    by_day = Window.partitionBy("Segment").orderBy("Day")
    from_here = by_day.rowsBetween(0, Window.unboundedFollowing)
    curve = grid.join(leaving, ["Segment", "Day"], "left").na.fill(0).withColumn("At_Risk", F.sum("left").over(from_here))
    stayed = F.product(1 - F.col("Bought") / F.col("At_Risk")).over(by_day)
    return curve.select("Segment", "Day", "At_Risk", "Bought", (1 - stayed).alias("Share_Bought_Again"))
