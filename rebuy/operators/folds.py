"""Walk-forward folds over snapshot dates and the per-fold training statistics.

A fold tests one snapshot date and trains on earlier dates. Dates are few
(one per month of history), so fold tables are small; statistics are
computed once per date from the panel and pooled per fold, which keeps the
cost linear in the panel however many folds there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.dates import midnight
from rebuy.schema import HORIZON_DAYS, MODEL_FEATURES


def date_index(panel: DataFrame, date_col: str = "Cutoff_Date") -> DataFrame:
    """Distinct dates with their 1-based position and row count."""
    counts = panel.groupBy(date_col).agg(F.count(F.lit(1)).alias("Rows"))
    # One row per snapshot date: ordering them needs no partitioning.
    order = Window.orderBy(date_col)
    return counts.withColumn("idx", F.row_number().over(order))


def walk_forward_folds(
    panel: DataFrame, min_train_cutoffs: int = 1, purge_days: int = 0
) -> DataFrame:
    """One row per (Test_Cutoff, Train_Cutoff) pair with fold number and sizes.

    Test date ``i`` (1-based) for ``i > min_train_cutoffs`` trains on dates
    ``1..i-1``; with ``purge_days`` only training dates at least that many
    days before the test date are kept (fold numbers do not change).
    """
    dates = date_index(panel)
    tests = dates.where(F.col("idx") > min_train_cutoffs).select(
        (F.col("idx") - min_train_cutoffs).cast("int").alias("Fold"),
        F.col("Cutoff_Date").alias("Test_Cutoff"),
        F.col("Rows").alias("Test_Rows"),
        F.explode(F.sequence(F.lit(1), F.col("idx") - 1)).alias("train_idx"),
    )
    trains = dates.select(
        F.col("idx").alias("train_idx"), F.col("Cutoff_Date").alias("Train_Cutoff"), F.col("Rows").alias("Train_Rows")
    )
    pairs = tests.join(trains, "train_idx")
    if purge_days:
        pairs = pairs.where(F.date_add("Train_Cutoff", purge_days) <= F.col("Test_Cutoff"))
    return pairs.select(
        "Fold",
        "Test_Cutoff",
        "Train_Cutoff",
        F.col("Train_Rows").cast("bigint"),
        F.col("Test_Rows").cast("bigint"),
    )


def fold_leakage_audit(folds: DataFrame, snapshots: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label days past the test date and positives decided after it, per fold pair.

    ``snapshots`` needs ``First_Label_Time``. Only pairs whose label window
    reaches past the test date can leak, so only those are joined with the
    positive rows of their training date.
    """
    pairs = folds.select(
        "Test_Cutoff",
        "Train_Cutoff",
        F.greatest(F.lit(0), F.datediff(F.date_add("Train_Cutoff", horizon_days), F.col("Test_Cutoff")))
        .cast("int")
        .alias("Leak_Days"),
    )
    positives = snapshots.where(F.col("Target") == 1).select(
        F.col("Cutoff_Date").alias("Train_Cutoff"), "First_Label_Time"
    )
    train_pos = positives.groupBy("Train_Cutoff").agg(F.count(F.lit(1)).alias("Train_Positives"))
    leaky = pairs.where(F.col("Leak_Days") > 0).select("Test_Cutoff", "Train_Cutoff")
    leaked = (
        positives.join(leaky, "Train_Cutoff")
        .where(F.col("First_Label_Time") > midnight(F.col("Test_Cutoff")))
        .groupBy("Test_Cutoff", "Train_Cutoff")
        .agg(F.count(F.lit(1)).alias("Leaked_Positives"))
    )
    return (
        pairs.join(train_pos, "Train_Cutoff", "left")
        .join(leaked, ["Test_Cutoff", "Train_Cutoff"], "left")
        .select(
            "Test_Cutoff",
            "Train_Cutoff",
            "Leak_Days",
            F.coalesce(F.col("Train_Positives"), F.lit(0)).cast("bigint").alias("Train_Positives"),
            F.coalesce(F.col("Leaked_Positives"), F.lit(0)).cast("bigint").alias("Leaked_Positives"),
        )
    )


def design_matrix(panel: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Keys, label and the fifteen model inputs as an array of doubles."""
    return panel.select(
        "CustomerID",
        "Cutoff_Date",
        "Target",
        F.array(*[F.col(f).cast("double") for f in features]).alias("Features"),
    )


def scaler_statistics(panel: DataFrame, folds: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each input over each fold's
    training rows; the deviation is 1 for a constant input.

    One pass over the panel gives each date's means and variances. They are pooled
    around the fold's own mean, which stays accurate for inputs with large values.
    """

    def summary(f: str) -> Column:
        x = F.col(f).cast("double")
        return F.struct(F.lit(f).alias("Feature"), F.avg(x).alias("mean"), F.var_pop(x).alias("var"), F.min(x).alias("lo"), F.max(x).alias("hi"))

    wide = panel.groupBy("Cutoff_Date").agg(F.count(F.lit(1)).alias("n"), *[summary(f).alias(f) for f in features])
    per_date = wide.select("Cutoff_Date", "n", F.inline(F.array(*features)))
    fold = Window.partitionBy("Test_Cutoff", "Feature")
    parts = (
        folds.select("Test_Cutoff", F.col("Train_Cutoff").alias("Cutoff_Date"))
        .join(per_date, "Cutoff_Date")
        .withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(fold) / F.sum("n").over(fold))
    )
    off = F.col("mean") - F.col("centre")
    var = F.sum(F.col("n") * (F.col("var") + off * off)) / F.sum("n")
    constant = (F.max("hi") == F.min("lo")) | (var == 0)
    return parts.groupBy("Test_Cutoff", "Feature", F.col("centre").alias("Mean")).agg(F.when(constant, F.lit(1.0)).otherwise(F.sqrt(var)).alias("Std"))


def class_weights(panel: DataFrame, folds: DataFrame) -> DataFrame:
    """Balanced weights n / (2 x rows of the class) over each fold's training rows."""
    per_date = panel.groupBy("Cutoff_Date", F.col("Target").alias("Class")).agg(F.count(F.lit(1)).alias("Rows"))
    pooled = (
        folds.select("Test_Cutoff", F.col("Train_Cutoff").alias("Cutoff_Date"))
        .join(per_date, "Cutoff_Date")
        .groupBy("Test_Cutoff", "Class")
        .agg(F.sum("Rows").alias("Rows"))
    )
    total = Window.partitionBy("Test_Cutoff")
    return pooled.select(
        "Test_Cutoff",
        F.col("Class").cast("int"),
        F.col("Rows").cast("bigint"),
        (F.sum("Rows").over(total).cast("double") / (F.lit(2.0) * F.col("Rows").cast("double"))).alias("Weight"),
    )
