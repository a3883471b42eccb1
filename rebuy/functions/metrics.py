"""Classification metrics as column expressions over confusion cells.

Cells are long columns ``TP``, ``FP``, ``FN`` and ``TN``. Every ratio is 0 when
its denominator is 0. Macro-F1 averages over the classes that occur among the
labels or the predictions; balanced accuracy averages the recall of the
classes that occur among the labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The decision-threshold grid: 91 values from 0.05 to 0.95, computed in
# double precision as i * ((0.95 - 0.05) / 90) + 0.05.
GRID_SIZE = 91
GRID_STEP = (0.95 - 0.05) / 90
GRID_START = 0.05
THRESHOLD_GRID = [i * GRID_STEP + GRID_START for i in range(GRID_SIZE)]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def differs(x: Column, y: Column, tolerance: float = 1e-9) -> Column:
    """Whether two numbers differ by more than ``tolerance`` times the larger absolute value."""
    x, y = x.cast("double"), y.cast("double")
    return F.abs(x - y) > tolerance * F.greatest(F.abs(x), F.abs(y))


def f1_positive(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def f1_negative(tn: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tn, 2 * tn + fn + fp)


def macro_f1(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    has_pos = (tp + fp + fn) > 0
    has_neg = (tn + fp + fn) > 0
    total = F.when(has_pos, f1_positive(tp, fp, fn)).otherwise(0.0) + F.when(
        has_neg, f1_negative(tn, fp, fn)
    ).otherwise(0.0)
    classes = has_pos.cast("int") + has_neg.cast("int")
    return ratio(total, classes)


def balanced_accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    has_pos = (tp + fn) > 0
    has_neg = (tn + fp) > 0
    total = F.when(has_pos, ratio(tp, tp + fn)).otherwise(0.0) + F.when(
        has_neg, ratio(tn, tn + fp)
    ).otherwise(0.0)
    return ratio(total, has_pos.cast("int") + has_neg.cast("int"))


def five_metrics(
    tp: Column | str = "TP", fp: Column | str = "FP", fn: Column | str = "FN", tn: Column | str = "TN"
) -> list[Column]:
    """Macro_F1, Balanced_Accuracy, Recall_Class_0, Recall_Class_1, Precision_Class_1."""
    tp, fp, fn, tn = (F.col(c) if isinstance(c, str) else c for c in (tp, fp, fn, tn))
    return [
        macro_f1(tp, fp, fn, tn).alias("Macro_F1"),
        balanced_accuracy(tp, fp, fn, tn).alias("Balanced_Accuracy"),
        ratio(tn, tn + fp).alias("Recall_Class_0"),
        ratio(tp, tp + fn).alias("Recall_Class_1"),
        ratio(tp, tp + fp).alias("Precision_Class_1"),
    ]


def confusion_cells(label: Column, prediction: Column) -> list[Column]:
    """Aggregate expressions counting the four cells."""
    return [
        F.count_if((label == 1) & (prediction == 1)).alias("TP"),
        F.count_if((label == 0) & (prediction == 1)).alias("FP"),
        F.count_if((label == 1) & (prediction == 0)).alias("FN"),
        F.count_if((label == 0) & (prediction == 0)).alias("TN"),
    ]


def grid_bucket(score: Column) -> Column:
    """Number of grid thresholds at or below ``score`` (0..91).

    A score is predicted positive at threshold ``t_i`` exactly when its bucket
    exceeds ``i``. The estimate from the step is corrected against the exact
    grid values, so the result matches a comparison with every threshold.
    """
    est = F.floor((score - F.lit(GRID_START)) / F.lit(GRID_STEP)) + 1
    est = F.least(F.greatest(est, F.lit(0)), F.lit(GRID_SIZE)).cast("int")

    def grid_at(i: Column) -> Column:
        return i.cast("double") * F.lit(GRID_STEP) + F.lit(GRID_START)

    up = F.when((est < GRID_SIZE) & (grid_at(est) <= score), est + 1).otherwise(est)
    return F.when((up > 0) & (grid_at(up - 1) > score), up - 1).otherwise(up)
