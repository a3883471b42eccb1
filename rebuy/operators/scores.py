"""Evaluation of delivered model scores against actual repeat purchases.

Scores arrive per customer, snapshot date and model, sometimes more than
once. The latest delivery is kept, joined to the snapshot row of the same
customer and date for its label, and evaluated per date, walk-forward, per
segment and on a single holdout date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.metrics import f1_positive
from rebuy.operators.metrics import (
    best_threshold_from_counts,
    classification_report,
    roc_auc,
    threshold_counts,
    top_share_lift,
)
from rebuy.operators.segments import lifecycle_segment
from rebuy.schema import FOLD_METRIC_COLUMNS, LEADERBOARD_COLUMNS, METRICS, MODELS

SCORE_KEYS = ["CustomerID", "Cutoff_Date", "Model"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest non-null delivery per (CustomerID, Cutoff_Date, Model)."""
    latest = (
        scores.where(F.col("Purchase_Probability").isNotNull())
        .groupBy(*SCORE_KEYS)
        .agg(F.max(F.struct("scored_at", "Purchase_Probability")).alias("s"))
    )
    return latest.select(*SCORE_KEYS, F.col("s.Purchase_Probability").alias("Purchase_Probability"))


def scored_snapshots(scores: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest scores of customers with a snapshot row at the score date, with
    the row's label, frequency and recency."""
    snap = snapshots.select("CustomerID", "Cutoff_Date", "Target", "Frequency", "Recency")
    return latest_scores(scores).join(snap, ["CustomerID", "Cutoff_Date"]).select(
        "CustomerID", "Cutoff_Date", "Model", "Purchase_Probability", "Target", "Frequency", "Recency"
    )


def per_date_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Five metrics per (Model, Cutoff_Date) at a fixed threshold."""
    predicted = scored.withColumn("Prediction", (F.col("Purchase_Probability") >= threshold).cast("int"))
    return classification_report(predicted, ["Model", "Cutoff_Date"]).select(
        "Model", "Cutoff_Date", "Customers", *METRICS
    )


def training_pairs(scored: DataFrame) -> DataFrame:
    """(Model, Test_Cutoff, Train_Cutoff) for every score date after a model's first."""
    dates = scored.select("Model", "Cutoff_Date").distinct()
    tests = dates.select("Model", F.col("Cutoff_Date").alias("Test_Cutoff"))
    trains = dates.select("Model", F.col("Cutoff_Date").alias("Train_Cutoff"))
    # Both sides hold one row per model and score date.
    return tests.join(trains, "Model").where(F.col("Train_Cutoff") < F.col("Test_Cutoff"))


def pooled_thresholds(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Best grid threshold per (Model, Test_Cutoff) over the pooled training dates.

    Grid-bucket counts are taken once per date and summed per fold, so each
    score row is read once however many folds use it.
    """
    per_date = threshold_counts(scored, ["Model", "Cutoff_Date"])
    pooled = (
        pairs.join(per_date.withColumnRenamed("Cutoff_Date", "Train_Cutoff"), ["Model", "Train_Cutoff"])
        .groupBy("Model", "Test_Cutoff", "bucket")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    return best_threshold_from_counts(pooled, ["Model", "Test_Cutoff"])


def evaluate_at_thresholds(test_rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """AUC, five metrics at each fold's threshold and top-decile lift per fold.

    ``test_rows`` carry ``Test_Cutoff``; ``thresholds`` one row per (Model, Test_Cutoff).
    """
    keys = ["Model", "Test_Cutoff"]
    predicted = test_rows.join(thresholds, keys).withColumn(
        "Prediction", (F.col("Purchase_Probability") >= F.col("Selected_Threshold")).cast("int")
    )
    report = classification_report(predicted, keys).select(*keys, "Customers", *METRICS)
    rates = test_rows.groupBy(*keys).agg(F.avg(F.col("Target").cast("double")).alias("Target_Rate"))
    auc = roc_auc(test_rows, keys).select(*keys, "AUC")
    top = top_share_lift(test_rows, keys, percents=(0.1,)).select(
        *keys, F.col("Precision_Top").alias("Precision_Top_10pct"), F.col("Lift").alias("Lift_Top_10pct")
    )
    return report.join(rates, keys).join(auc, keys).join(top, keys)


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Walk-forward evaluation of delivered scores.

    Each model's threshold is tuned on all its earlier dates pooled, then
    measured on the next date.
    """
    pairs = training_pairs(scored)
    sizes = scored.groupBy("Model", "Cutoff_Date").agg(F.count(F.lit(1)).alias("n"))
    train_sizes = (
        pairs.join(sizes.withColumnRenamed("Cutoff_Date", "Train_Cutoff"), ["Model", "Train_Cutoff"])
        .groupBy("Model", "Test_Cutoff")
        .agg(F.count(F.lit(1)).alias("Train_Cutoffs"), F.sum("n").alias("Train_Customers"))
    )
    thresholds = pooled_thresholds(scored, pairs)
    test_rows = scored.join(
        train_sizes.select("Model", F.col("Test_Cutoff").alias("Cutoff_Date")), ["Model", "Cutoff_Date"]
    ).withColumnRenamed("Cutoff_Date", "Test_Cutoff")
    evaluated = evaluate_at_thresholds(test_rows, thresholds.select("Model", "Test_Cutoff", "Selected_Threshold"))
    out = evaluated.join(train_sizes, ["Model", "Test_Cutoff"]).join(thresholds, ["Model", "Test_Cutoff"])
    return out.select(
        "Model",
        "Test_Cutoff",
        F.col("Train_Cutoffs").cast("bigint"),
        F.col("Train_Customers").cast("bigint"),
        F.col("Customers").alias("Test_Customers"),
        "Target_Rate",
        F.col("Selected_Threshold").alias("Train_Selected_Threshold"),
        F.col("Macro_F1_At_Threshold").alias("Train_Macro_F1_At_Threshold"),
        "AUC",
        *METRICS,
        "Precision_Top_10pct",
        "Lift_Top_10pct",
    ).select(*FOLD_METRIC_COLUMNS)


def model_leaderboard(folds: DataFrame) -> DataFrame:
    """Unweighted means and sample deviations of fold quality per model."""
    return (
        folds.groupBy("Model")
        .agg(
            F.count_distinct("Test_Cutoff").cast("bigint").alias("Folds"),
            F.avg("AUC").alias("Mean_AUC"),
            F.stddev_samp("AUC").alias("Std_AUC"),
            F.avg("Macro_F1").alias("Mean_Macro_F1"),
            F.stddev_samp("Macro_F1").alias("Std_Macro_F1"),
            F.avg("Balanced_Accuracy").alias("Mean_Balanced_Accuracy"),
            F.avg("Recall_Class_0").alias("Mean_Recall_Class_0"),
            F.avg("Recall_Class_1").alias("Mean_Recall_Class_1"),
            F.avg("Lift_Top_10pct").alias("Mean_Lift_Top_10pct"),
        )
        .select(*LEADERBOARD_COLUMNS)
        .orderBy(F.col("Mean_Macro_F1").desc(), F.col("Model"))
    )


def best_model(leaderboard: DataFrame) -> DataFrame:
    """The model with the highest mean macro-F1, ties to the first name."""
    return (
        leaderboard.orderBy(F.col("Mean_Macro_F1").desc_nulls_last(), F.col("Model"))
        .limit(1)
        .select("Model", "Mean_Macro_F1", "Folds")
    )


def segment_metrics(
    test_predictions: DataFrame, model: DataFrame
) -> DataFrame:
    """Quality of one model's fold predictions within each lifecycle segment.

    ``test_predictions`` carry Model, Target, Prediction, Purchase_Probability,
    Frequency and Recency; ``model`` is a one-row frame naming the model.
    """
    rows = test_predictions.join(model.select("Model"), "Model").withColumn(
        "Segment", lifecycle_segment(F.col("Frequency"), F.col("Recency"))
    )
    report = classification_report(rows, ["Model", "Segment"])
    extra = rows.groupBy("Model", "Segment").agg(
        F.avg(F.col("Target").cast("double")).alias("Target_Rate"),
        F.avg("Purchase_Probability").alias("Avg_Purchase_Probability"),
    )
    return (
        report.join(extra, ["Model", "Segment"])
        .select("Model", "Segment", "Customers", "Target_Rate", *METRICS, "Avg_Purchase_Probability")
        .orderBy(F.col("Customers").desc(), F.col("Segment"))
    )


def fold_test_predictions(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """Test rows of every walk-forward fold with the fold's tuned prediction."""
    thresholds = folds.select("Model", F.col("Test_Cutoff").alias("Cutoff_Date"), "Train_Selected_Threshold")
    return scored.join(thresholds, ["Model", "Cutoff_Date"]).withColumn(
        "Prediction", (F.col("Purchase_Probability") >= F.col("Train_Selected_Threshold")).cast("int")
    )


def scorecard(rows: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """One row per customer: the actual outcome and each model's probability.

    ``rows`` hold one date's CustomerID, Model, Purchase_Probability and Target.
    """
    wide = (
        rows.groupBy("CustomerID")
        .pivot("Model", models)
        .agg(F.first("Purchase_Probability"), F.max("Target"))
    )
    out = wide.select(
        "CustomerID",
        F.greatest(*[F.col(f"{m}_max(Target)") for m in models]).cast("int").alias("Actual_Target"),
        *[F.col(f"{m}_first(Purchase_Probability)").alias(m.replace(" ", "_") + "_Prob") for m in models],
    )
    return out


def latest_date_rows(scored: DataFrame, date_col: str = "Cutoff_Date") -> DataFrame:
    latest = scored.agg(F.max(date_col).alias("_latest"))
    return scored.join(F.broadcast(latest), F.col(date_col) == F.col("_latest")).drop("_latest")


def holdout_comparison(scored: DataFrame) -> DataFrame:
    """Each model on the latest score date: quality at 0.5 and at a threshold
    tuned on all earlier dates pooled, plus top 10% and 20% lift."""
    latest = scored.agg(F.max("Cutoff_Date").alias("Test_Cutoff"))
    test = scored.join(F.broadcast(latest), F.col("Cutoff_Date") == F.col("Test_Cutoff")).drop("Cutoff_Date")
    train = scored.join(F.broadcast(latest), F.col("Cutoff_Date") < F.col("Test_Cutoff"))
    keys = ["Model", "Test_Cutoff"]
    train_info = train.groupBy(*keys).agg(F.count_distinct("Cutoff_Date").alias("Train_Cutoffs"))
    thresholds = best_threshold_from_counts(
        threshold_counts(train, keys), keys
    ).select(*keys, "Selected_Threshold")

    half = test.withColumn("Prediction", (F.col("Purchase_Probability") >= 0.5).cast("int"))
    at_half = classification_report(half, keys).select(
        *keys,
        F.col("Customers").alias("Test_Customers"),
        f1_positive(F.col("TP"), F.col("FP"), F.col("FN")).alias("F1_Default_0_50"),
        F.col("Macro_F1").alias("Macro_F1_Default_0_50"),
        F.col("Balanced_Accuracy").alias("Balanced_Accuracy_0_50"),
    )
    tuned = test.join(thresholds, keys).withColumn(
        "Prediction", (F.col("Purchase_Probability") >= F.col("Selected_Threshold")).cast("int")
    )
    at_tuned = classification_report(tuned, keys).select(
        *keys,
        F.col("Macro_F1").alias("Selected_Macro_F1"),
        F.col("Balanced_Accuracy").alias("Selected_Balanced_Accuracy"),
        "Recall_Class_0",
        "Recall_Class_1",
    )
    rates = test.groupBy(*keys).agg(F.avg(F.col("Target").cast("double")).alias("Target_Rate"))
    auc = roc_auc(test, keys).select(*keys, "AUC")
    top = top_share_lift(test, keys).groupBy(*keys).agg(
        F.max(F.when(F.col("Percent") == 0.1, F.col("Precision_Top"))).alias("Precision_Top_10pct"),
        F.max(F.when(F.col("Percent") == 0.1, F.col("Lift"))).alias("Lift_Top_10pct"),
        F.max(F.when(F.col("Percent") == 0.2, F.col("Precision_Top"))).alias("Precision_Top_20pct"),
        F.max(F.when(F.col("Percent") == 0.2, F.col("Lift"))).alias("Lift_Top_20pct"),
    )
    out = (
        at_half.join(rates, keys)
        .join(auc, keys)
        .join(thresholds, keys, "left")
        .join(at_tuned, keys, "left")
        .join(train_info, keys, "left")
        .join(top, keys)
    )
    return out.select(
        "Model",
        F.coalesce(F.col("Train_Cutoffs"), F.lit(0)).cast("bigint").alias("Train_Cutoffs"),
        "Test_Cutoff",
        "Test_Customers",
        "Target_Rate",
        "AUC",
        "F1_Default_0_50",
        "Macro_F1_Default_0_50",
        "Balanced_Accuracy_0_50",
        "Selected_Macro_F1",
        "Selected_Threshold",
        "Selected_Balanced_Accuracy",
        "Recall_Class_0",
        "Recall_Class_1",
        "Precision_Top_10pct",
        "Lift_Top_10pct",
        "Precision_Top_20pct",
        "Lift_Top_20pct",
    )


def rule_model_comparison(rule_backtest: DataFrame, folds: DataFrame) -> DataFrame:
    """Rules and models averaged only over dates where every one was evaluated."""
    models = folds.select("Model").distinct().count()
    model_dates = (
        folds.groupBy(F.col("Test_Cutoff").alias("Cutoff_Date"))
        .agg(F.count_distinct("Model").alias("m"))
        .where(F.col("m") == models)
        .select("Cutoff_Date")
    )
    common = rule_backtest.select("Cutoff_Date").distinct().join(model_dates, "Cutoff_Date")
    rules = rule_backtest.join(common, "Cutoff_Date").select(
        F.col("Baseline").alias("Method"), F.lit("rule").alias("Kind"), "Cutoff_Date", *METRICS
    )
    fitted = folds.withColumnRenamed("Test_Cutoff", "Cutoff_Date").join(common, "Cutoff_Date").select(
        F.col("Model").alias("Method"), F.lit("model").alias("Kind"), "Cutoff_Date", *METRICS
    )
    return (
        rules.unionByName(fitted)
        .groupBy("Method", "Kind")
        .agg(
            F.count_distinct("Cutoff_Date").cast("bigint").alias("Folds"),
            F.avg("Macro_F1").alias("Mean_Macro_F1"),
            F.avg("Balanced_Accuracy").alias("Mean_Balanced_Accuracy"),
            F.avg("Recall_Class_1").alias("Mean_Recall_Class_1"),
        )
        .orderBy(F.col("Mean_Macro_F1").desc(), F.col("Method"))
    )



def calibration_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Mean predicted probability against the actual repeat rate in equal-width
    probability bands, per model and score date (band ``b`` holds scores in
    [b / bands, (b + 1) / bands), the top band also 1.0)."""
    band = F.least(F.floor(F.col("Purchase_Probability") * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return scored.groupBy("Model", "Cutoff_Date", band.alias("Band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("Customers"),
        F.avg("Purchase_Probability").alias("Mean_Probability"),
        F.avg(F.col("Target").cast("double")).alias("Repeat_Rate"),
    )
