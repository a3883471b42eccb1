"""Evaluation operators: grouped classification metrics, AUC, thresholds, lift.

All take grouping columns, so one implementation serves models per date,
rules per cutoff, folds and segments. Each reduces rows to small per-group
or per-score tables with map-side aggregation before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.metrics import (
    GRID_SIZE,
    GRID_START,
    GRID_STEP,
    confusion_cells,
    five_metrics,
    grid_bucket,
    macro_f1,
)
from rebuy.operators.ranking import rank_within, running_totals


def classification_report(
    df: DataFrame, group_cols: list[str], label: str = "Target", prediction: str = "Prediction"
) -> DataFrame:
    """``Customers`` (rows) and the five metrics per group."""
    cells = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("Customers"), *confusion_cells(F.col(label), F.col(prediction))
    )
    return cells.select(*group_cols, F.col("Customers").cast("bigint"), *five_metrics(), "TP", "FP", "FN", "TN")


def roc_auc(df: DataFrame, group_cols: list[str], label: str = "Target", score: str = "Purchase_Probability") -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs ranked right,
    ties counting one half; null when a group lacks either class.

    Rows are first reduced to one per distinct score, then a running count
    of negatives below each score gives every positive's share of pairs.
    """
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cum = running_totals(per_score, group_cols, [score], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    pairs = F.col("pos").cast("decimal(38,0)") * (2 * below + F.col("neg")).cast("decimal(38,0)")
    sums = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("Positives"), F.sum("neg").alias("Negatives"), F.sum(pairs).alias("twice_right")
    )
    auc = F.when(
        (F.col("Positives") > 0) & (F.col("Negatives") > 0),
        F.col("twice_right").cast("double")
        / (F.lit(2.0) * F.col("Positives").cast("double") * F.col("Negatives").cast("double")),
    )
    return sums.select(
        *group_cols,
        F.col("Positives").cast("bigint"),
        F.col("Negatives").cast("bigint"),
        auc.alias("AUC"),
    )


def auc_difference(scored: DataFrame) -> DataFrame:
    """Difference in AUC between every two models at each score date, with its standard error.

    A customer's placement under a model is the share of the other class that the
    model puts on the right side, ties counting one half. Only customers whom both
    models scored take part. Placements depend on score and class alone, so they
    are worked out once per distinct score and then joined to the customers.
    """
    scores = scored.select("Cutoff_Date", "CustomerID", "Model", "Purchase_Probability", "Target")
    a = scores.withColumnsRenamed({"Model": "Model_A", "Purchase_Probability": "score_A"})
    b = scores.drop("Target").withColumnsRenamed({"Model": "Model_B", "Purchase_Probability": "score_B"})
    pair = ["Cutoff_Date", "Model_A", "Model_B"]
    # One row per customer and pair of models, of which there are few.
    both = a.join(b, ["Cutoff_Date", "CustomerID"]).where("Model_A < Model_B").select(*pair, "Target", "score_A", "score_B")
    both = both.groupBy(*pair, "Target", "score_A", "score_B").agg(F.count(F.lit(1)).alias("rows"))

    positive = F.col("Target") == 1
    classes = both.groupBy(*pair).agg(F.sum(F.when(positive, F.col("rows")).otherwise(0)).alias("P"), F.sum(F.when(~positive, F.col("rows")).otherwise(0)).alias("N"))
    placed = both.join(classes, pair)
    for side in ("A", "B"):
        score = f"score_{side}"
        per_score = both.groupBy(*pair, score).agg(
            F.sum(F.when(positive, F.col("rows")).otherwise(0)).alias("pos"), F.sum(F.when(~positive, F.col("rows")).otherwise(0)).alias("neg")
        )
        ranks = running_totals(per_score, pair, [score], ["pos", "neg"]).select(
            *pair,
            score,
            (F.col("cum_neg") - F.col("neg") / 2).alias(f"negatives_below_{side}"),
            (F.col("cum_pos") - F.col("pos") / 2).alias(f"positives_below_{side}"),
        )
        placed = placed.join(ranks, [*pair, score])
        right = F.when(positive, F.col(f"negatives_below_{side}") / F.nullif("N", F.lit(0)))
        placed = placed.withColumn(f"place_{side}", right.otherwise(1 - F.col(f"positives_below_{side}") / F.nullif("P", F.lit(0))))

    d, rows = F.col("place_A") - F.col("place_B"), F.col("rows")

    def of(label: Column, value: Column) -> Column:
        return F.sum(F.when(label, value * rows))

    sums = placed.groupBy(*pair, "P", "N").agg(
        (of(positive, F.col("place_A")) / F.nullif("P", F.lit(0))).alias("AUC_A"),
        (of(positive, F.col("place_B")) / F.nullif("P", F.lit(0))).alias("AUC_B"),
        *[of(label, v).alias(name) for label, name_of in ((positive, "pos"), (~positive, "neg")) for v, name in ((d, f"d_{name_of}"), (d * d, f"dd_{name_of}"))],
    )

    def variance_of_mean(name: str, size: str) -> Column:
        k = F.col(size)
        spread = F.greatest(F.col(f"dd_{name}") - F.col(f"d_{name}") * F.col(f"d_{name}") / k, F.lit(0.0))
        return F.when(k >= 2, spread / (k - 1) / k)

    return sums.select(
        *pair,
        F.col("P").cast("bigint").alias("Positives"),
        F.col("N").cast("bigint").alias("Negatives"),
        "AUC_A",
        "AUC_B",
        (F.col("AUC_A") - F.col("AUC_B")).alias("Difference"),
        F.sqrt(variance_of_mean("pos", "P") + variance_of_mean("neg", "N")).alias("Std_Error"),
    )


def threshold_counts(
    df: DataFrame, group_cols: list[str], label: str = "Target", score: str = "Purchase_Probability"
) -> DataFrame:
    """Positive and negative rows per group and threshold-grid bucket."""
    return df.groupBy(*group_cols, grid_bucket(F.col(score)).alias("bucket")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def threshold_curve(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Confusion cells and macro-F1 at each of the 91 grid thresholds per group."""
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*group_cols, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("i"))
    # A bucket-b row is predicted positive at thresholds i < b.
    at = counts.where(F.col("bucket") > 0).select(*group_cols, (F.col("bucket") - 1).alias("i"), "pos", "neg")
    curve = grid.join(at, [*group_cols, "i"], "left").fillna(0, subset=["pos", "neg"])
    above = Window.partitionBy(*group_cols).orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = curve.select(
        *group_cols,
        "i",
        F.sum("pos").over(above).alias("TP"),
        F.sum("neg").over(above).alias("FP"),
        "P",
        "N",
    )
    curve = curve.withColumn("FN", F.col("P") - F.col("TP")).withColumn("TN", F.col("N") - F.col("FP"))
    return curve.withColumn(
        "threshold", F.col("i").cast("double") * F.lit(GRID_STEP) + F.lit(GRID_START)
    ).withColumn("macro_f1", macro_f1(F.col("TP"), F.col("FP"), F.col("FN"), F.col("TN")))


def best_threshold_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """The grid threshold with the highest macro-F1 per group, lowest on ties."""
    curve = threshold_curve(counts, group_cols)
    best = curve.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("macro_f1"), (-F.col("i")).alias("neg_i"), F.col("threshold"))).alias("b")
    )
    return best.select(
        *group_cols,
        F.col("b.threshold").alias("Selected_Threshold"),
        F.col("b.macro_f1").alias("Macro_F1_At_Threshold"),
    )


def best_threshold(
    df: DataFrame, group_cols: list[str], label: str = "Target", score: str = "Purchase_Probability"
) -> DataFrame:
    return best_threshold_from_counts(threshold_counts(df, group_cols, label, score), group_cols)


def top_share_lift(
    df: DataFrame,
    group_cols: list[str],
    label: str = "Target",
    score: str = "Purchase_Probability",
    id_col: str = "CustomerID",
    percents: tuple[float, ...] = (0.1, 0.2),
) -> DataFrame:
    """Precision and lift among the top ``max(1, ceil(N x p))`` scores per group.

    Ties in score go to the smaller ``id_col``.
    """
    ranked = rank_within(df.select(*group_cols, label, score, id_col), group_cols, [F.col(score).desc(), F.col(id_col).asc()])
    stats = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("N"), F.avg(F.col(label).cast("double")).alias("base"))
    ks = [F.greatest(F.lit(1), F.ceil(F.col("N").cast("double") * F.lit(p))).cast("bigint") for p in percents]
    stats = stats.select(*group_cols, "N", "base", *[k.alias(f"k{i}") for i, k in enumerate(ks)])
    joined = ranked.join(stats, group_cols)
    hits = joined.groupBy(*group_cols, "base", *[f"k{i}" for i in range(len(percents))]).agg(
        *[F.sum(F.when(F.col("rank") <= F.col(f"k{i}"), F.col(label)).otherwise(0)).alias(f"h{i}") for i in range(len(percents))]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("Percent"),
                    F.col(f"k{i}").alias("Top_Rows"),
                    (F.col(f"h{i}").cast("double") / F.col(f"k{i}").cast("double")).alias("Precision_Top"),
                )
                for i, p in enumerate(percents)
            ]
        )
    ).alias("r")
    out = hits.select(*group_cols, "base", rows).select(*group_cols, "base", "r.*")
    lift = F.when(F.col("base") > 0, F.col("Precision_Top") / F.col("base")).otherwise(F.lit(0.0))
    return out.select(
        *group_cols,
        F.col("Percent").cast("double"),
        F.col("Top_Rows").cast("bigint"),
        "Precision_Top",
        lift.alias("Lift"),
    )

