"""Boosted trees of several training sets, fitted together."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rebuy.operators.boosting import BINS, BoostedTrees, _best_splits
from rebuy.operators.models import ModelSettings, fit_boosted_models, score
from rebuy.plans.modelling import backtest, load_saved, refit_and_save
from rebuy.schema import BOOSTED, MODEL_FEATURES

QUICK = ModelSettings(boosted_rounds=6, boosted_rate=0.3)


def _rows(spark):
    """Groups 0 and 1 buy again if the first input is high, group 2 if it is low."""
    inputs = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in MODEL_FEATURES]
    rows = spark.range(900).select("id", (F.col("id") % 3).cast("int").alias("part"), *inputs)
    high = F.col(MODEL_FEATURES[0]) > 50
    return rows.withColumn("Target", F.when(F.col("part") == 2, ~high).otherwise(high).cast("int")).cache()


def test_passes_do_not_grow_with_the_number_of_training_sets(spark):
    rows, jobs = _rows(spark), []
    for members in ([[1, 1, 0]], [[1, 0, 0], [0, 1, 0], [1, 1, 0], [0, 0, 1], [1, 1, 1]]):
        name = f"boosting-{len(members)}"
        spark.sparkContext.setJobGroup(name, name)
        assert len(fit_boosted_models(rows, F.col("part"), np.array(members, bool), QUICK)) == len(members)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]


def test_rows_of_one_partition_take_no_job_per_round(spark):
    rows, jobs = _rows(spark), []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"rounds-{rounds}", "boosting")
        fit_boosted_models(rows, F.col("part"), np.array([[1, 1, 0], [0, 0, 1]], bool), replace(QUICK, boosted_rounds=rounds))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0]


def test_trees_are_the_same_whether_tasks_share_sums_or_not(spark, monkeypatch):
    rows, found = _rows(spark), []
    for partitions in (1, 2):
        # The rows lie in one partition both times; the second fit adds up sums as if there were more.
        if partitions > 1:
            monkeypatch.setattr(RDD, "getNumPartitions", lambda self: partitions)
        models = fit_boosted_models(rows, F.col("part"), np.array([[1, 1, 0], [0, 0, 1]], bool), QUICK)
        found.append([{p.name: v for p, v in m.stages[-1].extractParamMap().items()} for m in models])
    assert found[0] == found[1]


def test_each_model_learns_from_its_own_rows_and_can_be_saved(spark, scratch_dir):
    rows = _rows(spark)
    models = fit_boosted_models(rows, F.col("part"), np.array([[1, 1, 0], [0, 0, 1]], bool), QUICK)
    for model, wanted in zip(models, (True, False)):
        scored = score(model, rows).collect()
        assert all((r.Purchase_Probability > 0.5) == ((r[MODEL_FEATURES[0]] > 50) == wanted) for r in scored if abs(r[MODEL_FEATURES[0]] - 50) > 5)
    models[0].write().save(f"{scratch_dir}/model")
    again = score(PipelineModel.load(f"{scratch_dir}/model"), rows)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, score(models[0], rows).collect()))


def test_best_splits_match_a_search_over_every_cut():
    rng = np.random.default_rng(3)
    sums = np.stack([rng.normal(0, 5, (4, 6, BINS)), rng.uniform(0, 2, (4, 6, BINS))], axis=-1)
    sums[:, 1:] *= (sums[:, :1].sum(axis=2) / sums[:, 1:].sum(axis=2))[:, :, None]
    sums[..., 1] = np.abs(sums[..., 1])
    places = np.arange(6 * BINS).reshape(6, BINS)
    which, codes, gains, leaves = _best_splits(sums, places)
    for node in range(4):
        found = []
        for f in range(6):
            g, h = sums[node, f].sum(axis=0)
            for b in range(BINS):
                (gl, hl), (gr, hr) = sums[node, f, : b + 1].sum(axis=0), sums[node, f, b + 1 :].sum(axis=0)
                if hl >= 1 and hr >= 1:
                    found.append((gl**2 / (hl + 1) + gr**2 / (hr + 1) - g**2 / (h + 1), f, places[f, b], -gl / (hl + 1), -gr / (hr + 1)))
        best = max(found)
        assert (which[node], codes[node]) == best[1:3]
        assert (gains[node], *leaves[node]) == pytest.approx((best[0], *best[3:]))


def test_backtest_and_refit_use_the_trees_fitted_together(spark, scratch_dir):
    dates = [dt.date(2022, m, 28) for m in (1, 2, 3)]
    panel = _rows(spark).select(
        F.col("id").alias("CustomerID"), F.element_at(F.array(*map(F.lit, dates)), F.col("part") + 1).alias("Cutoff_Date"), "Target", *MODEL_FEATURES
    )
    predictions, info = backtest(spark, panel, f"{scratch_dir}/out", [BOOSTED], settings=QUICK)
    assert predictions.count() == 600 and sorted(r.Train_Customers for r in info.collect()) == [300, 600]
    assert refit_and_save(spark, panel, BOOSTED, f"{scratch_dir}/model", QUICK).first().Train_Rows == 900
    assert isinstance(load_saved(spark, f"{scratch_dir}/model")[0].stages[-1], BoostedTrees)
