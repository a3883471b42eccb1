"""What snapshots of one sales channel miss of customers who also buy in another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.dates import half_day
from rebuy.operators.calendar import cutoff_frame, lines_by_window
from rebuy.operators.snapshots import is_label_line


def channel_label_gap(lines: DataFrame, cutoffs: list[dt.date], channel: str = "shop") -> DataFrame:
    """Customers and repeat buyers per date, seen by one channel and by all of them.

    ``lines`` are clean lines with a ``Channel``. Windows start and end at
    midnight, so a customer's lines are first reduced to the days that have any,
    with 00:00 kept apart; only these days are paired with dates.
    """
    half_days = lines.select(
        "CustomerID",
        (F.col("Channel") == channel).alias("own"),
        is_label_line(F.col("InvoiceNo"), F.col("Quantity")).alias("repeats"),
        half_day(F.col("InvoiceDate")).alias("InvoiceDate"),
    ).distinct()
    own, seen, bought = F.col("own"), F.col("in_obs"), F.col("in_label") & F.col("repeats")
    customers = (
        lines_by_window(half_days, cutoffs)
        .groupBy("CustomerID", "Cutoff_Date")
        .agg(
            F.bool_or(seen).alias("known"),
            F.bool_or(seen & own).alias("known_here"),
            F.bool_or(bought).alias("repeater"),
            F.bool_or(bought & own).alias("repeater_here"),
        )
        .where("known")
    )
    here = F.col("known_here")
    counts = customers.groupBy("Cutoff_Date").agg(
        F.count_if(here).alias("Shop_Customers"),
        F.count(F.lit(1)).alias("All_Customers"),
        F.count_if(~here).alias("Web_Only_Customers"),
        F.count_if(here & F.col("repeater_here")).alias("Shop_Repeaters"),
        F.count_if("repeater").alias("All_Repeaters"),
        F.count_if(here & F.col("repeater") & ~F.col("repeater_here")).alias("Missed_Repeaters"),
    )
    return cutoff_frame(lines.sparkSession, cutoffs).join(counts, "Cutoff_Date", "left").na.fill(0)
