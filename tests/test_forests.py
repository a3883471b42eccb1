"""Random forests of several training sets, fitted together."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rebuy.operators import boosting
from rebuy.operators.boosting import BINS
from rebuy.operators.forests import ForestTrees, best_splits
from rebuy.operators.models import ModelSettings, feature_importance, fit_forest_models, score
from rebuy.plans.modelling import backtest, load_saved, refit_and_save
from rebuy.schema import FOREST, MODEL_FEATURES

QUICK = ModelSettings(forest_trees=30, forest_depth=5)


def _rows(spark):
    """Groups 0 and 1 buy again if the first input is high, group 2 if it is low."""
    inputs = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in MODEL_FEATURES]
    rows = spark.range(900).select("id", (F.col("id") % 3).cast("int").alias("part"), *inputs)
    high = F.col(MODEL_FEATURES[0]) > 50
    return rows.withColumn("Target", F.when(F.col("part") == 2, ~high).otherwise(high).cast("int")).cache()


def test_passes_do_not_grow_with_trees_and_training_sets(spark):
    rows, jobs = _rows(spark), []
    for trees, members in ((5, [[1, 1, 0]]), (20, [[1, 0, 0], [0, 1, 0], [1, 1, 0], [0, 0, 1], [1, 1, 1]])):
        name = f"forests-{trees}"
        spark.sparkContext.setJobGroup(name, name)
        settings = ModelSettings(forest_trees=trees, forest_depth=3)
        assert len(fit_forest_models(rows, F.col("part"), np.array(members, bool), settings)) == len(members)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]


@pytest.mark.parametrize("partition_rows", [1_000_000, 200])
def test_each_forest_learns_from_its_own_rows_and_can_be_saved(spark, scratch_dir, monkeypatch, partition_rows):
    monkeypatch.setattr(boosting, "PARTITION_ROWS", partition_rows)
    rows = _rows(spark)
    models = fit_forest_models(rows, F.col("part"), np.array([[1, 1, 0], [0, 0, 1]], bool), QUICK)
    for model, wanted in zip(models, (True, False)):
        scored = score(model, rows).collect()
        clear = [r for r in scored if abs(r[MODEL_FEATURES[0]] - 50) > 10]
        right = [(r.Purchase_Probability > 0.5) == ((r[MODEL_FEATURES[0]] > 50) == wanted) for r in clear]
        assert np.mean(right) > 0.95
        importance = dict(feature_importance(model))
        assert sum(importance.values()) == pytest.approx(1.0) and max(importance, key=importance.get) == MODEL_FEATURES[0]
    models[0].write().save(f"{scratch_dir}/model")
    again = score(PipelineModel.load(f"{scratch_dir}/model"), rows)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, score(models[0], rows).collect()))


def test_best_splits_match_a_search_over_every_cut():
    counts = np.random.default_rng(4).integers(1, 6, (5, 3, BINS, 2)).astype(np.int32)
    counts[4] = 0
    counts[4, :, 0] = 9
    balance = np.array([0.7, 1.6])
    which, at, gains, shares, _ = best_splits(counts, balance, 10)

    def gini(rows):
        weighted = rows * balance
        return weighted.sum() * (1 - ((weighted / weighted.sum()) ** 2).sum())

    for node in range(4):
        found = []
        for f in range(3):
            for b in range(BINS):
                left, right = counts[node, f, : b + 1].sum(axis=0), counts[node, f, b + 1 :].sum(axis=0)
                if min(left.sum(), right.sum()) >= 10:
                    gain = gini(left + right) - gini(left) - gini(right)
                    found.append((gain, f, b, *(s[1] * balance[1] / (s * balance).sum() for s in (left, right))))
        best = max(found)
        assert (which[node], at[node]) == best[1:3]
        assert (gains[node], *shares[node]) == pytest.approx((best[0], *best[3:]))
    assert gains[4] == 0 and shares[4] == pytest.approx([1.6 / 2.3] * 2)


def test_backtest_and_refit_use_the_forests_fitted_together(spark, scratch_dir):
    dates = [dt.date(2022, m, 28) for m in (1, 2, 3)]
    panel = _rows(spark).select(
        F.col("id").alias("CustomerID"), F.element_at(F.array(*map(F.lit, dates)), F.col("part") + 1).alias("Cutoff_Date"), "Target", *MODEL_FEATURES
    )
    predictions, info = backtest(spark, panel, f"{scratch_dir}/out", [FOREST], settings=QUICK)
    assert predictions.count() == 600 and sorted(r.Train_Customers for r in info.collect()) == [300, 600]
    assert refit_and_save(spark, panel, FOREST, f"{scratch_dir}/model", QUICK).first().Train_Rows == 900
    assert isinstance(load_saved(spark, f"{scratch_dir}/model")[0].stages[-1], ForestTrees)
