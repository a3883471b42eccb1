"""Classifiers for repeat purchase, as ``pyspark.ml`` pipelines.

Three model families are supported, with the project's settings as
defaults:

* ``Logistic Regression``: class-balanced weights, L2 penalty of one half
  the squared coefficients on standardised inputs (intercept free), solved
  exactly (``rebuy.operators.logistic``).
* ``Random Forest``: 300 trees, depth 8, at least 10 rows per leaf, square
  root of the inputs per split, class weights balanced in each tree's sample,
  seed 42 (``rebuy.operators.forests``).
* ``Gradient Boosting``: 250 rounds of log-loss boosting with learning rate
  0.04, depth 3, 85% of rows and of inputs per round, seed 42
  (``rebuy.operators.boosting``).

Trees of several training sets are fitted together.

Standardisation is part of the fitted pipeline (a SQL transformer holding
the training means and deviations), so a saved pipeline scores new rows
exactly as it scored its training rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.operators.boosting import fit_boosted
from rebuy.operators.forests import fit_forests
from rebuy.operators.logistic import fit_logistic
from rebuy.schema import BOOSTED, FOREST, LOGISTIC, MODEL_FEATURES


@dataclass(frozen=True)
class ModelSettings:
    forest_trees: int = 300
    forest_depth: int = 8
    forest_min_leaf: int = 10
    boosted_rounds: int = 250
    boosted_rate: float = 0.04
    boosted_depth: int = 3
    boosted_subsample: float = 0.85
    boosted_feature_share: str = "0.85"
    logistic_penalty: float = 1.0
    logistic_max_iter: int = 1000
    logistic_tol: float = 1e-12
    seed: int = 42


DEFAULT_SETTINGS = ModelSettings()


def standardiser(stats: dict[str, tuple[float, float]], features: list[str] = MODEL_FEATURES) -> SQLTransformer:
    cols = ", ".join(
        f"(CAST({f} AS DOUBLE) - CAST({m!r} AS DOUBLE)) / CAST({s!r} AS DOUBLE) AS z_{f}" for f, (m, s) in stats.items()
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def fit_model(
    name: str,
    train: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    features: list[str] = MODEL_FEATURES,
) -> tuple[PipelineModel, dict[str, tuple[float, float]]]:
    """Fit one model on panel rows; returns the pipeline and its scaler statistics."""
    if name in FIT_TOGETHER:
        (model,) = FIT_TOGETHER[name](train, F.lit(0), np.ones((1, 1), bool), settings, features)
        return model, {f: (0.0, 1.0) for f in features}
    if name != LOGISTIC:
        raise ValueError(f"unknown model {name!r}")
    prepared = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(train.select("Target", *features))
    means, deviations, model = fit_logistic(prepared, settings.logistic_penalty, settings.logistic_max_iter, settings.logistic_tol)
    stats = dict(zip(features, zip(means.tolist(), deviations.tolist())))
    assembler = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features", handleInvalid="error")
    return PipelineModel([standardiser(stats, features), assembler, model]), stats


def fit_boosted_models(
    rows: DataFrame, group: Column, members: np.ndarray, settings: ModelSettings = DEFAULT_SETTINGS, features: list[str] = MODEL_FEATURES
) -> list[PipelineModel]:
    """Boosted trees for several training sets, fitted together.

    ``group`` numbers the rows' groups from 0; each line of ``members`` tells which of
    them its model learns from.
    """
    assembler, prepared = _grouped_inputs(rows, group, features)
    fitted = fit_boosted(
        prepared,
        members,
        rounds=settings.boosted_rounds,
        rate=settings.boosted_rate,
        depth=settings.boosted_depth,
        row_share=settings.boosted_subsample,
        input_share=float(settings.boosted_feature_share),
        seed=settings.seed,
    )
    return [PipelineModel([assembler, trees]) for trees in fitted]


def fit_forest_models(
    rows: DataFrame, group: Column, members: np.ndarray, settings: ModelSettings = DEFAULT_SETTINGS, features: list[str] = MODEL_FEATURES
) -> list[PipelineModel]:
    """Random forests for several training sets, fitted together; the sets are given as for boosted trees."""
    assembler, prepared = _grouped_inputs(rows, group, features)
    fitted = fit_forests(
        prepared,
        members,
        trees=settings.forest_trees,
        depth=settings.forest_depth,
        least_rows=settings.forest_min_leaf,
        tried=math.ceil(math.sqrt(len(features))),
        seed=settings.seed,
    )
    return [PipelineModel([assembler, trees]) for trees in fitted]


# Models whose training sets can be fitted together.
FIT_TOGETHER = {FOREST: fit_forest_models, BOOSTED: fit_boosted_models}


def _grouped_inputs(rows: DataFrame, group: Column, features: list[str]) -> tuple[VectorAssembler, DataFrame]:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return assembler, assembler.transform(rows.withColumn("group", group)).select("features", "Target", "group")


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``Purchase_Probability`` (probability of class 1) added."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("Purchase_Probability"))


def score_sets(models: list[PipelineModel], rows: DataFrame, group: Column, members: np.ndarray, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows with ``Set`` and ``Purchase_Probability`` added, once for each model whose set they belong to.

    ``group`` numbers the rows' groups from 0; each line of ``members`` tells which of
    them its model scores. All models are applied in one pass over the rows.
    """
    scorers = rows.sparkSession.sparkContext.broadcast([m.stages[-1].scorer() for m in models])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            columns, groups = np.stack([b[f].to_numpy(float) for f in features]), b["_group"].to_numpy(int)
            kept = b.drop(columns=[*features, "_group"])
            for k, scorer in enumerate(scorers.value):
                own = np.flatnonzero(members[k][groups])
                if len(own):
                    yield kept.iloc[own].assign(Set=k, Purchase_Probability=scorer(columns[:, own]))

    others = rows.drop(*features)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema)
    return rows.withColumn("_group", group).mapInPandas(scored, f"{kinds}, Set int, Purchase_Probability double")


def feature_importance(model: PipelineModel, features: list[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    """Impurity importances of a tree ensemble, else absolute coefficients, else zeros.

    Names come from the fitted assembler, so they never depend on column order
    elsewhere.
    """
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c[2:] if c.startswith("z_") else c for c in assembler.getInputCols()]
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = list(last.featureImportances.toArray())
    elif hasattr(last, "coefficients"):
        values = [abs(v) for v in last.coefficients.toArray()]
    else:
        values = [0.0] * len(names)
    by_name = dict(zip(names, values))
    return [(f, float(by_name.get(f, 0.0))) for f in features]


def coefficients(model: PipelineModel, features: list[str] = MODEL_FEATURES) -> list[tuple[str, float]]:
    last = model.stages[-1]
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c[2:] if c.startswith("z_") else c for c in assembler.getInputCols()]
    by_name = dict(zip(names, last.coefficients.toArray()))
    return [(f, float(by_name[f])) for f in features] + [("intercept", float(last.intercept))]
