"""Walk-forward model backtests, the final refit and scoring with a saved model.

Each fold trains on the panel dates before its test date (partition-pruned
reads of the panel table). Trees of all folds are fitted together; the other
models side by side from a small driver thread pool. The folds of a model are
then scored in one job. Fits and predictions are stored, so a rerun after a
failure repeats only what is missing and never doubles rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.operators import folds as fold_ops
from rebuy.operators.metrics import best_threshold, best_threshold_from_counts, classification_report, roc_auc, threshold_counts
from rebuy.operators.models import DEFAULT_SETTINGS, FIT_TOGETHER, ModelSettings, coefficients, fit_model, score, score_sets
from rebuy.operators.scores import evaluate_at_thresholds, model_leaderboard
from rebuy.plans.jobs import write_table
from rebuy.plans.versions import VersionedTable
from rebuy.plans.workspace import mark_finished, publish, table_exists
from rebuy.schema import BOOSTED, FOLD_METRIC_COLUMNS, FOREST, HORIZON_DAYS, LOGISTIC, MODEL_FEATURES, MODELS, PREDICTION_COLUMNS

KEYS = ["CustomerID", "Cutoff_Date"]
FIT_PARALLELISM_KEY = "rebuy.fit.parallelism"
DEFAULT_FIT_PARALLELISM = 8


def fold_plan(panel: DataFrame, purge_days: int = 0, min_train_cutoffs: int = 1) -> list[tuple[dt.date, list[dt.date]]]:
    """(test date, training dates) per fold, in test-date order. One row per
    pair of snapshot dates, so the plan is small."""
    pairs = fold_ops.walk_forward_folds(panel, min_train_cutoffs, purge_days).select("Test_Cutoff", "Train_Cutoff")
    plan: dict[dt.date, list[dt.date]] = {}
    for r in pairs.collect():
        plan.setdefault(r["Test_Cutoff"], []).append(r["Train_Cutoff"])
    return [(t, sorted(d)) for t, d in sorted(plan.items())]


def _slug(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_").lower()


def _model_rows(panel: DataFrame) -> DataFrame:
    return panel.select(*KEYS, "Target", *MODEL_FEATURES)


def train_threshold(scored: DataFrame) -> tuple[float, float]:
    """Best grid threshold on a model's own training scores (one small row)."""
    r = best_threshold(scored.withColumn("_all", F.lit(1)), ["_all"]).collect()[0]
    return float(r["Selected_Threshold"]), float(r["Macro_F1_At_Threshold"])


def _digest(dates: Iterable[dt.date]) -> str:
    return hashlib.sha1(",".join(d.isoformat() for d in dates).encode()).hexdigest()[:12]


def _fit_path(name: str, train_dates: Iterable[dt.date], fits_dir: str) -> str:
    return f"{fits_dir}/{_slug(name)}/{_digest(sorted(train_dates))}"


def _at(panel: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    return _model_rows(panel).where(F.col("Cutoff_Date").isin(list(dates)))


def _groups(sets: list[TrainDates]) -> tuple[list[dt.date], Column, np.ndarray]:
    """All dates of the sets, the number of a row's date among them, and which dates each set has."""
    dates = sorted(set().union(*sets))
    group = F.array_position(F.array(*map(F.lit, dates)), F.col("Cutoff_Date")).cast("int") - 1
    return dates, group, np.array([[d in s for d in dates] for s in sets])


def _score_dates(panel: DataFrame, models: list[PipelineModel], sets: list[TrainDates]) -> DataFrame:
    """The panel rows at each set's dates, scored by its model, in one pass over the panel."""
    dates, group, members = _groups(sets)
    return score_sets(models, _at(panel, dates), group, members)


def _fit_missing(panel: DataFrame, name: str, missing: list[TrainDates], settings: ModelSettings, pool: ThreadPoolExecutor) -> list[PipelineModel]:
    if name not in FIT_TOGETHER or len(missing) == 1:
        return list(pool.map(lambda s: fit_model(name, _at(panel, s), settings)[0], missing))
    dates, group, members = _groups(missing)
    return FIT_TOGETHER[name](_at(panel, dates), group, members, settings)


def fit_sets(
    spark: SparkSession, panel: DataFrame, name: str, train_sets: list[TrainDates], fits_dir: str, settings: ModelSettings, pool: ThreadPoolExecutor
) -> dict[TrainDates, tuple[PipelineModel, dict]]:
    """The model trained on each set of dates, with its size and tuned threshold.

    Saved under its training dates, so every fold and backtest that trains on
    the same dates shares one fit. Model and size are saved to a private folder
    first and moved into place together.
    """
    missing = [s for s in train_sets if not table_exists(spark, _fit_path(name, s, fits_dir))]
    fitted = {}
    if missing:
        models = _fit_missing(panel, name, missing, settings, pool)
        # At most 92 rows per fit, which the choice of the threshold reads more than once.
        found = threshold_counts(_score_dates(panel, models, missing), ["Set"])
        counts = spark.createDataFrame(found.collect(), found.schema).coalesce(1)
        sizes = counts.groupBy("Set").agg(F.sum(F.col("pos") + F.col("neg")).alias("n"))
        for r in best_threshold_from_counts(counts, ["Set"]).join(sizes, "Set").collect():
            fit = {"Train_Customers": r["n"], "Train_Selected_Threshold": r["Selected_Threshold"], "Train_Macro_F1_At_Threshold": r["Macro_F1_At_Threshold"]}
            fitted[missing[r["Set"]]] = models[r["Set"]], fit

    def saved(train_dates: TrainDates) -> tuple[PipelineModel, dict]:
        path = _fit_path(name, train_dates, fits_dir)
        if train_dates in fitted:
            model, fit = fitted[train_dates]

            def save(target: str) -> None:
                spark.createDataFrame([fit], FIT_DDL).coalesce(1).write.parquet(f"{target}/fit")
                model.write().save(f"{target}/pipeline")
                mark_finished(spark, target)

            if publish(spark, save, path):
                return model, fit
        return PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/fit").first().asDict()

    return dict(zip(train_sets, pool.map(saved, train_sets)))


TrainDates = tuple[dt.date, ...]
FIT_DDL = "Train_Customers bigint, Train_Selected_Threshold double, Train_Macro_F1_At_Threshold double"
FOLD_INFO_DDL = f"Model string, Test_Cutoff date, Train_Cutoffs bigint, {FIT_DDL}"


def run_folds(
    spark: SparkSession,
    panel: DataFrame,
    name: str,
    plan: list[tuple[dt.date, list[dt.date]]],
    out_dir: str,
    settings: ModelSettings,
    fits_dir: str,
    pool: ThreadPoolExecutor,
) -> str:
    """Fit (or load), tune and predict the folds of one model; returns the path of the predictions.

    The folds' sizes and thresholds are next to it, under the same name with ``_info``.
    """
    path = f"{out_dir}/{_slug(name)}/{_digest(test for test, _ in plan)}"
    if table_exists(spark, path) and table_exists(spark, path + "_info"):
        return path
    # Folds can share their training dates; each set is fitted once, the largest ones first.
    fits = fit_sets(spark, panel, name, sorted({tuple(trains) for _, trains in plan}, key=len, reverse=True), fits_dir, settings, pool)
    infos = [{"Model": name, "Test_Cutoff": test, "Train_Cutoffs": len(trains), **fits[tuple(trains)][1]} for test, trains in plan]
    threshold = F.element_at(F.array(*[F.lit(i["Train_Selected_Threshold"]) for i in infos]), F.col("Set") + 1)
    call = (F.col("Purchase_Probability") >= threshold).cast("int")
    scored = _score_dates(panel, [fits[tuple(trains)][0] for _, trains in plan], [(test,) for test, _ in plan])
    write_table(scored.withColumns({"Model": F.lit(name), "Selected_Threshold": threshold, "Prediction": call}).select(*PREDICTION_COLUMNS), path)
    write_table(spark.createDataFrame(infos, FOLD_INFO_DDL).coalesce(1), path + "_info")
    return path


def backtest(
    spark: SparkSession,
    panel: DataFrame,
    out_dir: str,
    models: list[str] = MODELS,
    purge_days: int = 0,
    settings: ModelSettings = DEFAULT_SETTINGS,
    parallelism: int | None = None,
    fits_dir: str | None = None,
    latest_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Backtest models on every walk-forward fold.

    Up to ``parallelism`` fits run at once (default: the session setting
    ``rebuy.fit.parallelism``, else 8). Backtests that share ``fits_dir`` share
    the models trained on the same dates. ``latest_only`` runs just the fold of
    the last test date. Returns (predictions, fold info); both
    are read back from the written fold tables.
    """
    plan = [(test, trains) for test, trains in fold_plan(panel, purge_days) if trains]
    if not plan:
        raise ValueError("no walk-forward fold has training dates")
    if latest_only:
        plan = plan[-1:]
    if parallelism is None:
        parallelism = int(spark.conf.get(FIT_PARALLELISM_KEY, str(DEFAULT_FIT_PARALLELISM)))
    # Each model goes on to its folds as soon as it is fitted; all share the workers that fit and save.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool, ThreadPoolExecutor(max_workers=len(models)) as by_model:
        paths = list(by_model.map(lambda name: run_folds(spark, panel, name, plan, out_dir, settings, fits_dir or f"{out_dir}/fits", pool), models))
    return spark.read.parquet(*paths).select(*PREDICTION_COLUMNS), spark.read.parquet(*[f"{p}_info" for p in paths])


def backtest_fold_metrics(predictions: DataFrame, info: DataFrame) -> DataFrame:
    """Fold table of a model backtest: sizes, tuned threshold and test quality."""
    test_rows = predictions.withColumnRenamed("Cutoff_Date", "Test_Cutoff")
    thresholds = info.select("Model", "Test_Cutoff", F.col("Train_Selected_Threshold").alias("Selected_Threshold"))
    evaluated = evaluate_at_thresholds(test_rows.drop("Selected_Threshold", "Prediction"), thresholds)
    return (
        evaluated.join(info, ["Model", "Test_Cutoff"])
        .withColumnRenamed("Customers", "Test_Customers")
        .select(*FOLD_METRIC_COLUMNS)
    )


def best_of(leaderboard: DataFrame) -> str:
    row = leaderboard.orderBy(F.col("Mean_Macro_F1").desc_nulls_last(), F.col("Model")).first()
    return row["Model"]


def refit_and_save(
    spark: SparkSession,
    panel: DataFrame,
    name: str,
    model_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit a model on every panel row and save pipeline, scaler and threshold together."""
    rows = _model_rows(panel)
    model, stats = fit_model(name, rows, settings)
    threshold, _ = train_threshold(score(model, rows))
    model.write().overwrite().save(f"{model_dir}/pipeline")
    summary = rows.agg(F.count(F.lit(1)).alias("Train_Rows"), F.count_distinct("Cutoff_Date").alias("Train_Cutoffs"))
    meta = summary.select(
        F.lit(name).alias("Model"),
        F.col("Train_Rows").cast("bigint"),
        F.col("Train_Cutoffs").cast("bigint"),
        F.lit(threshold).alias("Selected_Threshold"),
        F.array(*[F.lit(f) for f in stats]).alias("Features"),
        F.array(*[F.lit(m) for m, _ in stats.values()]).alias("Means"),
        F.array(*[F.lit(s) for _, s in stats.values()]).alias("Stds"),
    )
    write_table(meta.coalesce(1), f"{model_dir}/meta")
    return spark.read.parquet(f"{model_dir}/meta").select("Model", "Train_Rows", "Train_Cutoffs", "Selected_Threshold")


def load_saved(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its metadata, without refitting."""
    meta = spark.read.parquet(f"{model_dir}/meta").collect()[0].asDict()
    return PipelineModel.load(f"{model_dir}/pipeline"), meta


def score_with_saved(spark: SparkSession, model_dir: str, snapshot: DataFrame) -> DataFrame:
    model, meta = load_saved(spark, model_dir)
    threshold = float(meta["Selected_Threshold"])
    scored = score(model, snapshot.select(*KEYS, *MODEL_FEATURES))
    return scored.select(
        "CustomerID",
        "Cutoff_Date",
        F.lit(meta["Model"]).alias("Model"),
        "Purchase_Probability",
        F.lit(threshold).alias("Selected_Threshold"),
        (F.col("Purchase_Probability") >= F.lit(threshold)).cast("int").alias("Prediction"),
    )


def _latest_logistic(panel: DataFrame, settings: ModelSettings) -> tuple[dt.date, PipelineModel, dict]:
    """The last test date, and the logistic model of its fold with its scaler statistics."""
    plan = dict(fold_plan(panel))
    latest = max(plan)
    train = _model_rows(panel).where(F.col("Cutoff_Date").isin(plan[latest]))
    return latest, *fit_model(LOGISTIC, train, settings)


def logistic_fold_coefficients(panel: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> list[tuple[str, float]]:
    """Coefficients of the class-balanced logistic model of the latest fold."""
    return coefficients(_latest_logistic(panel, settings)[1])


def score_reasons(panel: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What each input adds to a customer's logistic score at the latest date, largest effect first.

    The fifteen contributions are ranked inside their row, so nothing is shuffled.
    """
    latest, model, stats = _latest_logistic(panel, settings)
    effects = dict(coefficients(model))
    reasons = []
    for place, f in enumerate(MODEL_FEATURES):
        mean, spread = stats[f]
        value = F.col(f).cast("double")
        effect = (value - mean) / spread * effects[f]
        reasons.append(F.struct((-F.abs(effect)).alias("order"), F.lit(place).alias("place"), F.lit(f).alias("Feature"), value.alias("Value"), effect.alias("Contribution")))
    rows = panel.where(F.col("Cutoff_Date") == F.lit(latest)).select(*KEYS, F.array_sort(F.array(*reasons)).alias("reasons"))
    log_odds = F.aggregate("reasons", F.lit(effects["intercept"]), lambda total, r: total + r["Contribution"])
    rows = rows.select(*KEYS, (1 / (1 + F.exp(-log_odds))).alias("p"), F.posexplode("reasons").alias("rank", "r"))
    return rows.select(*KEYS, "r.Feature", "r.Value", "r.Contribution", (F.col("rank") + 1).cast("int").alias("Reason_Rank"), F.col("p").alias("Purchase_Probability"))


# Per model, the setting that tuning changes and its values.
TUNED_SETTINGS = {
    LOGISTIC: ("logistic_penalty", (0.1, 1.0, 10.0)),
    FOREST: ("forest_depth", (4, 8, 12)),
    BOOSTED: ("boosted_depth", (2, 3, 5)),
}


def tune_models(
    spark: SparkSession, panel: DataFrame, scores_path: str, settings: ModelSettings = DEFAULT_SETTINGS, purge_days: int = HORIZON_DAYS
) -> DataFrame:
    """Quality of every setting on the latest date, trained on dates whose labels end before it.

    All fits share one kept copy of the rows and run side by side; their scores are
    written to ``scores_path`` and evaluated together.
    """
    latest, trains = fold_plan(panel, purge_days)[-1]
    last_date = panel.agg(F.max("Cutoff_Date")).first()[0]
    if latest != last_date:
        raise ValueError(f"no training date lies {purge_days} days or more before {last_date}")
    rows = _model_rows(panel).where(F.col("Cutoff_Date").isin([*trains, latest])).persist()
    is_test = F.col("Cutoff_Date") == F.lit(latest)

    def scored(candidate: tuple[str, float]) -> DataFrame:
        name, value = candidate
        model, _ = fit_model(name, rows.where(~is_test), replace(settings, **{TUNED_SETTINGS[name][0]: value}))
        labels = F.lit(name).alias("Model"), F.lit(float(value)).alias("Setting"), is_test.alias("is_test")
        return score(model, rows).select(*labels, "CustomerID", "Target", "Purchase_Probability")

    # The deepest boosted trees take longest, so they start first.
    candidates = [(name, value) for name, (_, values) in reversed(TUNED_SETTINGS.items()) for value in reversed(values)]
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        write_table(reduce(DataFrame.unionByName, pool.map(scored, candidates)), scores_path)
    rows.unpersist()

    keys = ["Model", "Setting"]
    scores = spark.read.parquet(scores_path)
    train, test = scores.where("NOT is_test"), scores.where("is_test")
    predicted = test.join(best_threshold(train, keys), keys).withColumn("Prediction", (F.col("Purchase_Probability") >= F.col("Selected_Threshold")).cast("int"))
    quality = classification_report(predicted, keys).select(*keys, F.col("Customers").alias("Test_Rows"), "Macro_F1")
    sizes = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("Train_Rows"))
    table = quality.join(sizes, keys).join(roc_auc(test, keys).select(*keys, "AUC"), keys)
    best = Window.partitionBy("Model").orderBy(F.desc("Macro_F1"), "Setting")
    return table.select(*keys, "Train_Rows", "Test_Rows", "AUC", "Macro_F1", (F.row_number().over(best) == 1).cast("int").alias("Best"))


def retrain(
    spark: SparkSession, panel: DataFrame, name: str, fits_dir: str, model_root: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the model in use again on newer labels, test both versions on the latest date, keep the better one.

    The version in use knows labels up to two label windows before the latest date,
    as the last run left it; the new one all labels that are complete. The model at
    ``model_root`` is replaced, with its scaling and threshold, only if the new version
    has the higher macro-F1.
    """
    latest = panel.agg(F.max("Cutoff_Date")).first()[0]
    complete = dict(fold_plan(panel, HORIZON_DAYS)).get(latest, [])
    known = [d for d in complete if d <= latest - dt.timedelta(days=2 * HORIZON_DAYS)]
    if not known:
        raise ValueError(f"no training date lies {2 * HORIZON_DAYS} days or more before {latest}")
    versions = {"Current": tuple(known), "Retrained": tuple(complete)}
    with ThreadPoolExecutor(max_workers=len(versions)) as pool:
        found = fit_sets(spark, panel, name, sorted(set(versions.values())), fits_dir, settings, pool)
    fits = {version: found[dates] for version, dates in versions.items()}

    test = _model_rows(panel).where(F.col("Cutoff_Date") == F.lit(latest))
    scored, sizes = [], []
    for version, (model, fit) in fits.items():
        threshold = fit["Train_Selected_Threshold"]
        call = (F.col("Purchase_Probability") >= threshold).cast("int")
        scored.append(score(model, test).select(F.lit(version).alias("Version"), "CustomerID", "Target", "Purchase_Probability", call.alias("Prediction")))
        sizes.append((version, name, len(versions[version]), fit["Train_Customers"], threshold))
    both = reduce(DataFrame.unionByName, scored)
    quality = classification_report(both, ["Version"]).select("Version", F.col("Customers").alias("Test_Rows"), "Macro_F1")
    table = spark.createDataFrame(sizes, "Version string, Model string, Train_Cutoffs bigint, Train_Rows bigint, Selected_Threshold double")
    rows = table.join(quality, "Version").join(roc_auc(both, ["Version"]).select("Version", "AUC"), "Version").collect()
    # Of equal versions the one in use stays; it comes first by name.
    kept = min(rows, key=lambda r: (-r["Macro_F1"], r["Version"]))["Version"]

    in_use = VersionedTable(spark, model_root)

    def save(version: str) -> None:
        model, fit = fits[version]

        def write(path: str) -> None:
            spark.createDataFrame([fit], FIT_DDL).coalesce(1).write.parquet(f"{path}/fit")
            model.write().save(f"{path}/pipeline")

        in_use.replace(write)

    if in_use.current() is None:
        save("Current")
    if kept == "Retrained":
        save(kept)
    columns = ["Version", "Model", "Train_Cutoffs", "Train_Rows", "Test_Rows", "Selected_Threshold", "AUC", "Macro_F1"]
    return spark.createDataFrame([(*[r[c] for c in columns], int(r["Version"] == kept)) for r in rows], RETRAINED_DDL)


RETRAINED_DDL = (
    "Version string, Model string, Train_Cutoffs bigint, Train_Rows bigint, Test_Rows bigint, "
    "Selected_Threshold double, AUC double, Macro_F1 double, Kept int"
)


def leaderboard_of(fold_table: DataFrame) -> DataFrame:
    return model_leaderboard(fold_table)
