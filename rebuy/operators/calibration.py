"""Correct delivered probabilities by the outcomes already known at each score date."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.schema import HORIZON_DAYS

CALIBRATED_COLUMNS = ["CustomerID", "Cutoff_Date", "Model", "Purchase_Probability", "Calibrated_Probability"]


def calibrated_scores(scored: DataFrame, horizon_days: int = HORIZON_DAYS, parallelism: int = 8) -> DataFrame:
    """Scores of each model and date mapped to the repeat rates seen for such scores before.

    A date learns from scores whose label window had ended by then; dates without
    any are left out. The map is the never-falling one with the least squared error,
    with straight lines between learned scores. It is fitted to one row per distinct
    score and date, and there is one fit per model and date, so few of them.
    """
    by_score = scored.groupBy("Model", "Cutoff_Date", "Purchase_Probability").agg(
        F.count(F.lit(1)).cast("double").alias("rows"), F.avg(F.col("Target").cast("double")).alias("rate")
    ).persist()
    dates = [(r["Model"], r["Cutoff_Date"]) for r in by_score.select("Model", "Cutoff_Date").distinct().collect()]
    regression = IsotonicRegression(featuresCol="Purchase_Probability", labelCol="rate", weightCol="rows", predictionCol="Calibrated_Probability")

    def corrected(model: str, date) -> DataFrame | None:
        known = by_score.where((F.col("Model") == model) & (F.date_add("Cutoff_Date", horizon_days) <= F.lit(date)))
        if known.isEmpty():
            return None
        rows = scored.where((F.col("Model") == model) & (F.col("Cutoff_Date") == F.lit(date)))
        return regression.fit(known).transform(rows).select(*CALIBRATED_COLUMNS)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = [part for part in pool.map(lambda d: corrected(*d), sorted(dates)) if part is not None]
    by_score.unpersist()
    if not found:
        return scored.withColumn("Calibrated_Probability", F.lit(0.0)).select(*CALIBRATED_COLUMNS).limit(0)
    return reduce(DataFrame.unionByName, found)


def expected_buyers(calibrated: DataFrame, scored: DataFrame) -> DataFrame:
    """Buyers to expect from delivered and from corrected scores, and actual ones, per model and date."""
    keys = ["CustomerID", "Cutoff_Date", "Model"]
    return (
        calibrated.join(scored.select(*keys, "Target"), keys)
        .groupBy("Model", "Cutoff_Date")
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            F.sum("Purchase_Probability").alias("Expected_As_Delivered"),
            F.sum("Calibrated_Probability").alias("Expected_Buyers"),
            F.sum("Target").alias("Actual_Buyers"),
        )
    )
