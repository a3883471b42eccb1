"""Model pipelines: the logistic objective, learning planted signal, save and load."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators import logistic
from rebuy.operators.metrics import roc_auc
from rebuy.operators.models import ModelSettings, coefficients, feature_importance, fit_model, score, score_sets
from rebuy.schema import BOOSTED, FOREST, LOGISTIC, MODEL_FEATURES


def _planted(spark, n=1500, seed=5):
    """Rows whose label depends on Frequency and Recency_vs_Cadence only."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        feats = {f: rng.gauss(0, 1) * (10 if f == "Net_Monetary" else 1) for f in MODEL_FEATURES}
        feats["Cutoff_Month"] = float(rng.choice([3, 4, 5]))
        feats["Frequency"] = float(rng.randint(0, 6))
        logit = 1.2 * feats["Frequency"] - 2.0 * feats["Recency_vs_Cadence"] - 2.5
        y = 1 if rng.random() < 1 / (1 + np.exp(-logit)) else 0
        rows.append((i, y, *[feats[f] for f in MODEL_FEATURES]))
    schema = "CustomerID bigint, Target int, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema).withColumn("Cutoff_Date", F.lit("2022-03-31").cast("date"))


def _newton_reference(pdf):
    x = pdf[MODEL_FEATURES].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[(x.max(0) == x.min(0)) | (sd == 0)] = 1.0
    a = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    y = pdf["Target"].to_numpy(float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    beta = np.zeros(a.shape[1])
    penalty = np.r_[0.0, np.ones(a.shape[1] - 1)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (w * (p - y)) + penalty * beta
        hess = (a * (w * p * (1 - p))[:, None]).T @ a + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return dict(zip(["intercept", *MODEL_FEATURES], beta))


def test_logistic_solves_weighted_l2_objective(spark):
    rows = _planted(spark)
    model, _ = fit_model(LOGISTIC, rows)
    got = dict(coefficients(model))
    want = _newton_reference(rows.toPandas())
    for name, value in want.items():
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-5), name


def test_logistic_settles_in_few_passes_on_nearly_dependent_inputs(spark):
    rows = _planted(spark, n=600).withColumn("Net_Monetary", F.col("Frequency") * 1000 + F.rand(1) * 1e-3)
    spark.sparkContext.setJobGroup("logistic", "logistic")
    model, _ = fit_model(LOGISTIC, rows)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("logistic"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 25
    got, want = dict(coefficients(model)), _newton_reference(rows.toPandas())
    assert got == pytest.approx(want, rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_of_one_class_always_predicts_it(spark, label):
    rows = _planted(spark, n=50).withColumn("Target", F.lit(label))
    assert {r.Purchase_Probability for r in score(fit_model(LOGISTIC, rows)[0], rows).collect()} == {float(label)}


@pytest.mark.parametrize("name,settings", [(FOREST, ModelSettings(forest_trees=40)), (BOOSTED, ModelSettings(boosted_rounds=30))])
def test_trees_learn_planted_signal(spark, name, settings):
    rows = _planted(spark)
    train, test = rows.where(F.col("CustomerID") % 3 != 0), rows.where(F.col("CustomerID") % 3 == 0)
    model, _ = fit_model(name, train, settings)
    scored = score(model, test)
    auc = roc_auc(scored.withColumn("g", F.lit(1)), ["g"]).collect()[0].AUC
    assert auc > 0.8
    importance = dict(feature_importance(model))
    assert sum(importance.values()) == pytest.approx(1.0)
    assert max(importance, key=importance.get) in {"Frequency", "Recency_vs_Cadence"}


def test_saved_pipeline_scores_like_the_fitted_one(spark, scratch_dir):
    from pyspark.ml import PipelineModel

    rows = _planted(spark, n=400)
    model, _ = fit_model(LOGISTIC, rows)
    path = os.path.join(scratch_dir, "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r.CustomerID: r.Purchase_Probability for r in score(model, rows).collect()}
    b = {r.CustomerID: r.Purchase_Probability for r in score(again, rows).collect()}
    assert a == b


def test_logistic_of_few_rows_takes_one_pass_over_the_input(spark, monkeypatch):
    rows = _planted(spark, n=600).repartition(6).cache()
    rows.count()
    spark.sparkContext.setJobGroup("one pass", "one pass")
    together = dict(coefficients(fit_model(LOGISTIC, rows)[0]))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("one pass"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Few jobs count the rows, and one fits the model; its steps take no jobs of their own.
    assert 0 < jobs <= 5
    monkeypatch.setattr(logistic, "PARTITION_ROWS", 100)
    assert together == pytest.approx(dict(coefficients(fit_model(LOGISTIC, rows)[0])), rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("name", [LOGISTIC, FOREST, BOOSTED])
def test_models_score_their_own_sets_in_one_pass(spark, name):
    rows = _planted(spark, n=400).cache()
    few = ModelSettings(forest_trees=5, boosted_rounds=5)
    group = (F.col("CustomerID") % 3).cast("int")
    members = np.array([[True, False, True], [False, True, True]])
    parts = [rows.where(group != 1), rows.where(group != 0)]
    models = [fit_model(name, part, few)[0] for part in parts]
    got = {(r.Set, r.CustomerID): r.Purchase_Probability for r in score_sets(models, rows, group, members).collect()}
    want = {(k, r.CustomerID): r.Purchase_Probability for k, (m, part) in enumerate(zip(models, parts)) for r in score(m, part).collect()}
    assert got == pytest.approx(want, abs=1e-12)
