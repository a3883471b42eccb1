"""Forecast what each customer will spend within the label window after a snapshot.

The model is log-linear: expected spend is ``exp(b + beta . z)`` of the standardised
logarithms of the model inputs. All walk-forward folds are fitted together by Newton's
method: every pass over the rows adds up the loss, gradient and curvature of each fold,
so the number of passes does not depend on the number of folds. What returns from a
pass has a fixed size per fold, however many rows there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators.campaigns import spend_after
from rebuy.operators.cleaning import MONEY_TYPE
from rebuy.plans.modelling import KEYS, fold_plan
from rebuy.schema import HORIZON_DAYS, MODEL_FEATURES

MOST_PASSES = 200


@dataclass(frozen=True)
class SpendModel:
    """Scaling and coefficients; ``intercept`` is None if no training row had any spend."""

    means: list[float]
    deviations: list[float]
    coefficients: list[float]
    intercept: float | None


def magnitude(feature: str) -> Column:
    """The logarithm of an input's size with its sign: spend spans several powers of ten."""
    x = F.col(feature).cast("double")
    return F.signum(x) * F.log(1 + F.abs(x))


def spend_rows(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """Model inputs of each snapshot row with ``Actual_Spend``, 0 without a repeat purchase."""
    found = panel.select(*KEYS, *MODEL_FEATURES).join(spend_after(clean, panel), KEYS, "left")
    return found.withColumn("Actual_Spend", F.coalesce("Spend_After", F.lit(0)).cast(MONEY_TYPE)).drop("Spend_After")


def _date_statistics(rows: DataFrame) -> pd.DataFrame:
    """Rows, spend, and the mean, variance and bounds of each input, per snapshot date."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("Actual_Spend").cast("double")).alias("spend")]
    for f in MODEL_FEATURES:
        x = magnitude(f)
        aggs += [F.avg(x).alias(f"mean_{f}"), F.var_pop(x).alias(f"var_{f}"), F.min(x).alias(f"lo_{f}"), F.max(x).alias(f"hi_{f}")]
    return rows.groupBy("Cutoff_Date").agg(*aggs).toPandas().sort_values("Cutoff_Date", ignore_index=True)


def fit_spend_models(rows: DataFrame, train_sets: list[tuple[dt.date, ...]]) -> list[SpendModel]:
    """One model per set of training dates.

    A model minimises the sum of ``expected - actual * ln(expected)`` plus half the
    sum of its squared coefficients, the intercept left out.
    """
    stats = _date_statistics(rows)
    dates = list(stats["Cutoff_Date"])
    members = np.array([[d in set(s) for d in dates] for s in train_sets])
    columns = lambda kind: stats[[f"{kind}_{f}" for f in MODEL_FEATURES]].to_numpy(float)
    n = members * stats["n"].to_numpy(float)
    share = n / n.sum(axis=1, keepdims=True)
    means = share @ columns("mean")
    spread = np.array([w @ (columns("var") + (columns("mean") - m) ** 2) for w, m in zip(share, means)])
    constant = np.array([columns("lo")[m].min(axis=0) == columns("hi")[m].max(axis=0) for m in members])
    deviations = np.where(constant | (spread == 0), 1.0, np.sqrt(spread))
    mean_spend = share @ (stats["spend"] / stats["n"]).to_numpy(float)

    place = F.array_position(F.array(*map(F.lit, dates)), F.col("Cutoff_Date")).cast("int") - 1
    inputs = rows.select(place.alias("place"), F.col("Actual_Spend").cast("double").alias("spend"), *[magnitude(f).alias(f) for f in MODEL_FEATURES]).persist()
    weights = np.zeros((len(train_sets), len(MODEL_FEATURES) + 1))
    open_sets = [k for k in range(len(train_sets)) if mean_spend[k] > 0]
    weights[open_sets, 0] = np.log(mean_spend[open_sets])
    steps, lengths, losses = np.zeros_like(weights), np.ones(len(weights)), np.full(len(weights), np.inf)
    for _ in range(MOST_PASSES):
        if not open_sets:
            break
        sums = _loss_sums(inputs, members, means, deviations, weights - lengths[:, None] * steps, open_sets)
        for k, (loss, gradient, curvature) in sums.items():
            if not loss <= losses[k] + 1e-12 * abs(losses[k]):
                lengths[k] /= 2
                continue
            weights[k] -= lengths[k] * steps[k]
            losses[k], lengths[k], steps[k] = loss, 1.0, np.linalg.solve(curvature, gradient)
            if gradient @ steps[k] < 1e-8:
                # This close, a whole step ends at the minimum but for rounding.
                weights[k] -= steps[k]
                open_sets.remove(k)
    inputs.unpersist()
    if open_sets:
        raise RuntimeError(f"the spend model did not settle in {MOST_PASSES} passes")
    return [
        SpendModel(m.tolist(), d.tolist(), w[1:].tolist(), float(w[0]) if spend > 0 else None)
        for m, d, w, spend in zip(means, deviations, weights, mean_spend)
    ]


def _loss_sums(
    inputs: DataFrame, members: np.ndarray, means: np.ndarray, deviations: np.ndarray, weights: np.ndarray, sets: list[int]
) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Loss, gradient and curvature of each set's model at ``weights``."""
    width = weights.shape[1]

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {k: np.zeros(1 + width + width * width) for k in sets}
        for batch in batches:
            place, spend, x = batch["place"].to_numpy(), batch["spend"].to_numpy(), batch[MODEL_FEATURES].to_numpy()
            for k in sets:
                mine = members[k][place]
                z = np.column_stack([np.ones(mine.sum()), (x[mine] - means[k]) / deviations[k]])
                with np.errstate(over="ignore", invalid="ignore"):
                    log_expected = z @ weights[k]
                    expected = np.exp(log_expected)
                    loss = (expected - spend[mine] * log_expected).sum()
                    totals[k] += np.concatenate([[loss], z.T @ (expected - spend[mine]), (z.T @ (z * expected[:, None])).ravel()])
        yield pd.DataFrame({"k": list(totals), "sums": list(totals.values())})

    parts = inputs.mapInPandas(partial_sums, "k int, sums array<double>")
    added = parts.select("k", F.posexplode("sums").alias("i", "x")).groupBy("k", "i").agg(F.sum("x").alias("x")).toPandas()
    penalty = np.diag([0.0] + [1.0] * (width - 1))
    found = {}
    for k, cells in added.sort_values("i").groupby("k"):
        total, w = cells["x"].to_numpy(), weights[k]
        found[int(k)] = (total[0] + w @ penalty @ w / 2, total[1 : width + 1] + penalty @ w, total[width + 1 :].reshape(width, width) + penalty)
    return found


def spend_backtest(rows: DataFrame, purge_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts for each test date by a model whose training spend was complete by then."""
    plan = fold_plan(rows, purge_days)
    if not plan:
        raise ValueError(f"no test date has a training date {purge_days} days before it")
    tests = [test for test, _ in plan]
    models = model_table(rows.sparkSession, tests, fit_spend_models(rows, [tuple(trains) for _, trains in plan]))
    # One model per test date, so the table is small.
    return rows.join(F.broadcast(models), "Cutoff_Date").select(*KEYS, "Actual_Spend", expected_spend().alias("Expected_Spend"))


def expected_spend() -> Column:
    """Forecast of a row that holds the inputs and, from ``model_table``, a model."""
    total = F.col("Intercept")
    for i, f in enumerate(MODEL_FEATURES):
        total = total + (magnitude(f) - F.col("Means")[i]) / F.col("Deviations")[i] * F.col("Coefficients")[i]
    return F.coalesce(F.exp(total), F.lit(0.0))


def model_table(spark: SparkSession, dates: list[dt.date], models: list[SpendModel]) -> DataFrame:
    """Models with their scaling, one row per date that they forecast for."""
    rows = [(d, MODEL_FEATURES, m.means, m.deviations, m.coefficients, m.intercept) for d, m in zip(dates, models)]
    ddl = "Cutoff_Date date, Features array<string>, Means array<double>, Deviations array<double>, Coefficients array<double>, Intercept double"
    return spark.createDataFrame(rows, ddl)
