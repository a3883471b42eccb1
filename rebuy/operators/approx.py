"""Approximate summaries for very large panels and line tables.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna sketch per
group) and distinct counts HyperLogLog++; both merge map-side, so their
memory does not grow with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.calendar import cutoff_frame
from rebuy.operators.snapshots import windowed_products

QUANTILE_FEATURES = ["Recency", "Frequency", "Gross_Monetary", "Net_Monetary"]
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def feature_quantiles(
    panel: DataFrame,
    features: list[str] = QUANTILE_FEATURES,
    quantiles: list[float] = QUINTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantile boundaries of features at each cutoff.

    With ``accuracy`` a, each boundary's rank is within n / a of the exact one.
    """
    aggs = [
        F.percentile_approx(F.col(f).cast("double"), quantiles, accuracy).alias(f) for f in features
    ]
    per_cutoff = panel.groupBy("Cutoff_Date").agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("Feature"), F.lit(q).alias("Quantile"), F.col(f)[i].alias("Value"))
                for f in features
                for i, q in enumerate(quantiles)
            ]
        )
    ).alias("c")
    return per_cutoff.select("Cutoff_Date", cells).select(
        "Cutoff_Date",
        F.col("c.Feature").alias("Feature"),
        F.col("c.Quantile").cast("double").alias("Quantile"),
        F.col("c.Value").cast("double").alias("Value"),
    )


def window_distinct_counts(
    clean: DataFrame, cutoffs: list[dt.date], relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct purchased products and buyers in each cutoff's window.

    A window that holds only returns counts zero of both.
    """
    counts = windowed_products(clean, cutoffs).groupBy("Cutoff_Date").agg(
        F.approx_count_distinct("StockCode", relative_error).cast("double").alias("Approx_Products"),
        F.approx_count_distinct("CustomerID", relative_error).cast("double").alias("Approx_Buyers"),
    )
    return cutoff_frame(clean.sparkSession, cutoffs).join(counts, "Cutoff_Date", "left").na.fill(0.0)
