"""Named analytics queries over a folder of source tables.

Each function takes a session and the folder holding ``invoice_lines``
(and, where needed, ``invoice_lines_text`` and ``model_scores``) and returns
a DataFrame. Stage tables (clean lines, snapshots, scored snapshots) are
written once per process into the shared workspace and reused by later
queries on the same folder, as the project's stages reuse stored results.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators import approx, calibration, campaigns, channels, cleaning, drift, folds, metrics, repurchase, scores, segments, snapshots
from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar as calendar_of, cutoff_frame
from rebuy.operators.models import feature_importance as model_importance
from rebuy.plans import forecasting, incremental, jobs, modelling
from rebuy.plans.workspace import Workspace, table_exists
from rebuy.schema import BOOSTED, FOREST, LOGISTIC, MODEL_FEATURES, MODELS
from rebuy.sources.reports import write_csv_report
from rebuy.streaming import activity, outcomes
from rebuy.sources.invoices import read_invoice_lines, read_model_scores, read_text_export, table_path


class Inputs:
    """Source tables of one folder and the stage tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str, workspace: Workspace | None = None):
        self.spark = spark
        self.folder = folder
        self.ws = workspace or Workspace.for_input(spark, folder)

    @property
    def raw_path(self) -> str:
        return table_path(self.folder, "invoice_lines")

    def raw(self) -> DataFrame:
        return read_invoice_lines(self.spark, self.raw_path)

    def text(self) -> DataFrame:
        return read_text_export(self.spark, table_path(self.folder, "invoice_lines_text"))

    def model_scores(self) -> DataFrame:
        return read_model_scores(self.spark, table_path(self.folder, "model_scores"))

    def clean(self, force: bool = False) -> DataFrame:
        return jobs.clean_job(self.spark, self.raw_path, self.ws.path("clean"), force=force)

    def snapshots(self, force: bool = False) -> DataFrame:
        self.clean()
        return jobs.snapshot_job(
            self.spark, self.ws.path("clean"), self.ws.path("snapshots"), raw_path=self.raw_path, force=force
        )

    def panel(self) -> DataFrame:
        return jobs.panel_of(self.snapshots())

    def cutoffs(self) -> list[dt.date]:
        return jobs.distinct_dates(self.snapshots(), "Cutoff_Date")

    def scored(self) -> DataFrame:
        """Latest delivered scores joined to their snapshot rows, stored once."""
        path = self.ws.path("scored_snapshots")
        if not table_exists(self.spark, path):
            raw_scores = self.model_scores()
            dates = jobs.distinct_dates(raw_scores, "Cutoff_Date")
            snaps = jobs.snapshots_at(self.clean(), dates)
            jobs.write_table(scores.scored_snapshots(raw_scores, snaps), path)
        return self.spark.read.parquet(path)

    def backtest(
        self, models: list[str] = MODELS, purge_days: int = 0, latest_only: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Walk-forward predictions and fold info; finished folds are reused."""
        out = self.ws.path("purged_backtest" if purge_days else "backtest")
        return modelling.backtest(
            self.spark, self.panel(), out, models, purge_days, fits_dir=self.ws.path("fits"), latest_only=latest_only
        )

    def model_folds(self, purge_days: int = 0) -> DataFrame:
        """Fold table of the three-model backtest, stored once."""
        name = "purged_model_fold_metrics" if purge_days else "model_fold_metrics"
        path = self.ws.path("reports", name)
        if not table_exists(self.spark, path):
            preds, info = self.backtest(purge_days=purge_days)
            pred_name = "purged_predictions" if purge_days else "predictions"
            jobs.write_table(preds, self.ws.path("reports", pred_name))
            table = modelling.backtest_fold_metrics(preds, info)
            jobs.write_table(table.coalesce(1), path)
            board = modelling.leaderboard_of(self.spark.read.parquet(path))
            board_name = name.replace("fold_metrics", "leaderboard")
            jobs.write_table(board.coalesce(1), self.ws.path("reports", board_name))
            write_csv_report(self.spark.read.parquet(path).orderBy("Test_Cutoff", "Model"), self.ws.path("csv", name))
            write_csv_report(board, self.ws.path("csv", board_name))
        return self.spark.read.parquet(path)

    def model_predictions(self) -> DataFrame:
        self.model_folds()
        return self.spark.read.parquet(self.ws.path("reports", "predictions"))

    def model_dir(self) -> str:
        """The refitted best model, saved with its scaler and threshold."""
        path = self.ws.path("model")
        if not table_exists(self.spark, path + "/meta"):
            best = modelling.best_of(modelling.leaderboard_of(self.model_folds()))
            modelling.refit_and_save(self.spark, self.panel(), best, path)
        return path

    def score_folds(self) -> DataFrame:
        path = self.ws.path("score_fold_metrics")
        if not table_exists(self.spark, path):
            jobs.write_table(scores.fold_metrics(self.scored()), path)
        return self.spark.read.parquet(path)


# ---------------------------------------------------------------- cleaning


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean shop invoice lines: customers with positive prices, codes trimmed,
    sales and returns split; written once and reused."""
    return Inputs(spark, folder).clean()


def ingest_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Web-shop text export typed into the raw line schema; bad rows quarantined."""
    inputs = Inputs(spark, folder)
    return jobs.text_ingest_job(
        spark,
        table_path(folder, "invoice_lines_text"),
        inputs.ws.path("web_lines"),
        inputs.ws.path("web_quarantine"),
    )


def clean_all_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the shop and the web shop as one table with a Channel column."""
    inputs = Inputs(spark, folder)
    web = ingest_text_export(spark, folder)
    path = inputs.ws.path("clean_all_channels")
    jobs.write_table(cleaning.clean_channels(inputs.raw(), web), path)
    return spark.read.parquet(path)


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines counted by the first cleaning rule that drops them."""
    return cleaning.line_quality(Inputs(spark, folder).raw())


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines delivered more than once, with copies and distinct load times."""
    return cleaning.duplicate_lines(Inputs(spark, folder).raw())


def return_split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime sales, returns and return share per customer."""
    return cleaning.return_split_summary(Inputs(spark, folder).clean())


# ---------------------------------------------------------------- snapshots


def cutoff_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot dates with a full lookback and a full label horizon; fails if none."""
    dates = collect_cutoffs(calendar_of(Inputs(spark, folder).clean()))
    return cutoff_frame(spark, dates)


def build_snapshot_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot panel: 20 point-in-time features and the 90-day label."""
    return Inputs(spark, folder).panel()


def _panel_columns(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return Inputs(spark, folder).snapshots().select("CustomerID", "Cutoff_Date", *cols)


def repeat_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Target per snapshot row: 1 when the customer buys again within 90 days after the cutoff."""
    return _panel_columns(spark, folder, ["Target"])


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and money features of each snapshot row from its 120-day window."""
    return _panel_columns(spark, folder, ["Net_Monetary", "Gross_Monetary", "Gross_Quantity", "Recency", "Frequency"])


def basket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Basket size, per-invoice means and product diversity of each snapshot row."""
    return _panel_columns(
        spark,
        folder,
        ["Avg_Basket_Size", "Mean_Quantity_Per_Invoice", "Mean_Spend_Per_Invoice", "Unique_Products", "Diversity_Score"],
    )


def purchase_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of the gaps between purchase invoices, and recency against that cadence."""
    return _panel_columns(spark, folder, ["Purchase_Interval_Mean", "Purchase_Interval_Std", "Recency_vs_Cadence"])


def trailing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase invoices and purchase spend in the last 60 and 90 days before each cutoff."""
    return _panel_columns(spark, folder, ["Freq_Last_60D", "Freq_Last_90D", "Spend_Last_60D", "Spend_Last_90D"])


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase in the window, days since the first, recency relative to that span."""
    return _panel_columns(
        spark, folder, ["First_Purchase_Date", "Last_Purchase_Date", "Lifetime_Days", "Customer_Age_Ratio"]
    )


def invoice_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase invoices per customer over the whole clean history."""
    return snapshots.invoice_timeline(Inputs(spark, folder).clean())


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive purchase invoices within each snapshot window."""
    clean = Inputs(spark, folder).clean()
    return snapshots.window_purchase_gaps(clean, collect_cutoffs(calendar_of(clean)))


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeat rate and rows without purchases at each cutoff: the first check of a panel."""
    return segments.snapshot_profile(Inputs(spark, folder).panel())


def lifecycle_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle segment of every snapshot row from its frequency and recency."""
    return segments.with_segment(Inputs(spark, folder).panel()).select("CustomerID", "Cutoff_Date", "Segment")


def segment_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per cutoff, the share of each lifecycle segment that bought again."""
    return segments.segment_repeat_rate(Inputs(spark, folder).panel())


def horizon_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat rates per cutoff for label horizons of 30, 60 and 90 days."""
    return snapshots.label_horizon_rates(Inputs(spark, folder).snapshots())


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile boundaries of recency, frequency and spend at each cutoff."""
    return approx.feature_quantiles(Inputs(spark, folder).panel())


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct purchased products and buyers in each cutoff's window."""
    clean = Inputs(spark, folder).clean()
    return approx.window_distinct_counts(clean, collect_cutoffs(calendar_of(clean)))


# ---------------------------------------------------------------- rules and folds


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding-window folds: each panel date tested once, trained on all earlier dates."""
    return folds.walk_forward_folds(Inputs(spark, folder).panel())


def purged_walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward folds keeping only training dates a full label horizon before the test date."""
    return folds.walk_forward_folds(Inputs(spark, folder).panel(), purge_days=90)


def fold_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label days past the test date and positives decided by test-period purchases, per fold pair."""
    snaps = Inputs(spark, folder).snapshots()
    return folds.fold_leakage_audit(folds.walk_forward_folds(snaps), snaps)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen model inputs and the label of every snapshot row."""
    return folds.design_matrix(Inputs(spark, folder).panel())


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each model input over each fold's training rows."""
    panel = Inputs(spark, folder).panel()
    return folds.scaler_statistics(panel, folds.walk_forward_folds(panel))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of each fold's training rows."""
    panel = Inputs(spark, folder).panel()
    return folds.class_weights(panel, folds.walk_forward_folds(panel))


# ---------------------------------------------------------------- delivered scores


def scored_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivered score per customer, date and model, with its actual label."""
    return Inputs(spark, folder).scored().select("CustomerID", "Cutoff_Date", "Model", "Purchase_Probability", "Target")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Macro-F1, balanced accuracy, recalls and precision of delivered scores at 0.5, per model and date."""
    return scores.per_date_metrics(Inputs(spark, folder).scored())


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of delivered scores per model and date."""
    return metrics.roc_auc(Inputs(spark, folder).scored(), ["Model", "Cutoff_Date"])


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Grid threshold maximising macro-F1 of delivered scores per model and date."""
    return metrics.best_threshold(Inputs(spark, folder).scored(), ["Model", "Cutoff_Date"])


def top_k_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and lift among the top 10% and 20% scores per model and date."""
    return metrics.top_share_lift(Inputs(spark, folder).scored(), ["Model", "Cutoff_Date"])


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward quality of delivered scores with thresholds tuned on earlier dates."""
    return Inputs(spark, folder).score_folds()


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by mean walk-forward quality; writes the fold and summary reports."""
    inputs = Inputs(spark, folder)
    board = scores.model_leaderboard(inputs.score_folds())
    jobs.write_table(inputs.score_folds().coalesce(1), inputs.ws.path("reports", "score_fold_metrics"))
    path = inputs.ws.path("reports", "score_leaderboard")
    jobs.write_table(board.coalesce(1), path)
    return spark.read.parquet(path).orderBy(F.col("Mean_Macro_F1").desc(), "Model")


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered model with the best mean walk-forward macro-F1."""
    return scores.best_model(scores.model_leaderboard(Inputs(spark, folder).score_folds()))


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Best delivered model's fold predictions, measured per lifecycle segment."""
    inputs = Inputs(spark, folder)
    fm = inputs.score_folds()
    best = scores.best_model(scores.model_leaderboard(fm))
    return scores.segment_metrics(scores.fold_test_predictions(inputs.scored(), fm), best)


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Actual outcome and every delivered model's probability per customer at the latest date."""
    return scores.scorecard(scores.latest_date_rows(Inputs(spark, folder).scored()))


def holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered models on the latest date: quality at 0.5 and at a threshold tuned on earlier dates."""
    return scores.holdout_comparison(Inputs(spark, folder).scored())



# ---------------------------------------------------------------- model backtests


def _backtest_rows(spark: SparkSession, folder: str, model: str) -> DataFrame:
    preds, _ = Inputs(spark, folder).backtest([model])
    return preds


def logistic_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward predictions of the class-balanced logistic model."""
    return _backtest_rows(spark, folder, LOGISTIC)


def forest_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward predictions of the random forest."""
    return _backtest_rows(spark, folder, FOREST)


def boosted_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward predictions of gradient-boosted trees."""
    return _backtest_rows(spark, folder, BOOSTED)


def walkforward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Three-model walk-forward backtest: fold metrics, leaderboard, saved best model."""
    inputs = Inputs(spark, folder)
    table = inputs.model_folds()
    inputs.model_dir()
    return table


def purged_walkforward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest on folds whose training labels end before the test date."""
    return Inputs(spark, folder).model_folds(purge_days=90)


def final_model_refit(spark: SparkSession, folder: str) -> DataFrame:
    """The best backtested model refitted on the whole panel and saved."""
    inputs = Inputs(spark, folder)
    return spark.read.parquet(inputs.model_dir() + "/meta").select(
        "Model", "Train_Rows", "Train_Cutoffs", "Selected_Threshold"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs ranked by importance in the saved model; writes the report."""
    inputs = Inputs(spark, folder)
    model, _ = modelling.load_saved(spark, inputs.model_dir())
    values = model_importance(model)
    order = sorted(range(len(values)), key=lambda i: (-values[i][1], i))
    rank = {values[i][0]: r + 1 for r, i in enumerate(order)}
    rows = [(f, v, rank[f]) for f, v in values]
    table = spark.createDataFrame(rows, "Feature string, Importance double, Rank int")
    jobs.write_table(table.coalesce(1), inputs.ws.path("reports", "feature_importance"))
    write_csv_report(table.orderBy("Rank"), inputs.ws.path("csv", "feature_importance"))
    write_csv_report(table.where(F.col("Rank") <= 12).orderBy("Rank"), inputs.ws.path("csv", "feature_importance_top12"))
    return table


def score_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Today's customers scored by the saved model at its saved threshold."""
    inputs = Inputs(spark, folder)
    clean = inputs.clean()
    today = clean.agg(F.to_date(F.max("InvoiceDate")).alias("d")).collect()[0]["d"]
    snapshot = jobs.snapshots_at(clean, [today])
    scored = modelling.score_with_saved(spark, inputs.model_dir(), snapshot)
    path = inputs.ws.path("reports", f"scored_snapshot_{today.isoformat()}")
    jobs.write_table(scored, path)
    return spark.read.parquet(path)


def model_segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The best backtested model's predictions measured per lifecycle segment."""
    inputs = Inputs(spark, folder)
    best = scores.best_model(modelling.leaderboard_of(inputs.model_folds()))
    panel = inputs.panel().select("CustomerID", "Cutoff_Date", "Target", "Frequency", "Recency")
    predictions = inputs.model_predictions().where(F.col("Model") == best.first()["Model"])
    rows = predictions.join(panel, ["CustomerID", "Cutoff_Date", "Target"], "left")
    report = scores.segment_metrics(rows, best)
    path = inputs.ws.path("reports", "segment_metrics")
    jobs.write_table(report.coalesce(1), path)
    ordered = spark.read.parquet(path).orderBy(F.col("Customers").desc(), "Segment")
    write_csv_report(ordered, inputs.ws.path("csv", "segment_metrics"))
    return ordered


def model_holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the three panel dates before the latest, test all models on the latest."""
    inputs = Inputs(spark, folder)
    panel = inputs.panel()
    dates = inputs.cutoffs()
    if len(dates) < 2:
        raise ValueError("a holdout needs at least two panel dates")
    test_date, train_dates = dates[-1], dates[-4:-1]
    path = inputs.ws.path("holdout_scores")
    if not table_exists(spark, path):
        rows = panel.select("CustomerID", "Cutoff_Date", "Target", *MODEL_FEATURES)
        train = rows.where(F.col("Cutoff_Date").isin(train_dates))
        test = rows.where(F.col("Cutoff_Date") == F.lit(test_date))

        def scored(name: str) -> list[DataFrame]:
            model, _ = modelling.fit_model(name, train)
            return [
                modelling.score(model, part).select(
                    "CustomerID", "Cutoff_Date", F.lit(name).alias("Model"), "Purchase_Probability", "Target"
                )
                for part in (train, test)
            ]

        with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
            parts = [p for group in pool.map(scored, MODELS) for p in group]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        jobs.write_table(union, path)
    return scores.holdout_comparison(spark.read.parquet(path))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Actual outcome and each backtested model's probability at the latest test date."""
    predictions, _ = Inputs(spark, folder).backtest(latest_only=True)
    return scores.scorecard(scores.latest_date_rows(predictions))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the logistic model of the latest fold on standardised inputs."""
    pairs = modelling.logistic_fold_coefficients(Inputs(spark, folder).panel())
    return spark.createDataFrame(pairs, "Feature string, Coefficient double")


def model_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Three settings of each model compared on the latest date, without label leakage."""
    inputs = Inputs(spark, folder)
    return modelling.tune_models(spark, inputs.panel(), inputs.ws.path("tuning_scores"))


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """What each input adds to a customer's logistic score at the latest snapshot date."""
    return modelling.score_reasons(Inputs(spark, folder).panel())


# ---------------------------------------------------------------- incremental and streaming


def incremental_clean_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append lines loaded after the stored high-water mark to the clean table.

    Runs against a new clean-table folder, so this call is a first run and
    appends every line loaded so far; later runs on the same folder append
    only newer loads.
    """
    state = Workspace.for_input(spark, folder, fresh=True)
    return incremental.append_new_lines(spark, Inputs(spark, folder).raw(), state.path("clean_increments"))


def affected_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot dates touched by the last seven days of loads."""
    inputs = Inputs(spark, folder)
    after, until = incremental.default_bounds(inputs.raw())
    return incremental.affected_cutoffs(inputs.clean(), after, until)


def incremental_panel_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Panel as of the last seven days of loads, refreshed to all loaded lines."""
    inputs = Inputs(spark, folder)
    clean = inputs.clean()
    after, until = incremental.default_bounds(inputs.raw())
    panel_dir = inputs.ws.path("panel_versions")
    incremental.start_panel(spark, clean, panel_dir, after)
    return jobs.panel_of(incremental.refresh_panel(spark, clean, panel_dir, after, until))


def streaming_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Shop lines cleaned by a stream with a checkpoint; returns the clean table."""
    state = Inputs(spark, folder).ws.path("stream_clean")
    q = activity.start_clean_ingest(spark, table_path(folder, "invoice_lines"), state + "/table", state + "/checkpoint")
    activity.run_until_caught_up([q])
    return spark.read.parquet(state + "/table")


def streaming_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-customer totals kept by streaming state; returns the running table."""
    state = Inputs(spark, folder).ws.path("stream_activity")
    activity.run_until_caught_up(activity.start_customer_activity(spark, table_path(folder, "invoice_lines"), state))
    return activity.customer_activity(spark, state)


def streaming_score_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """First repeat purchase after each delivered score, kept by a stream of scores and shop lines."""
    state = Inputs(spark, folder).ws.path("stream_outcomes")
    stream = outcomes.start_score_outcomes(spark, table_path(folder, "model_scores"), table_path(folder, "invoice_lines"), state)
    activity.run_until_caught_up([stream])
    return outcomes.score_outcomes(spark, state)


# ---------------------------------------------------------------- further reports


def late_data_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot as known on its date against the final one, per model input."""
    clean = Inputs(spark, folder).clean()
    return drift.late_data_skew(clean, collect_cutoffs(calendar_of(clean)))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input at a test date has moved from its training rows."""
    return drift.feature_drift(Inputs(spark, folder).panel())


def model_auc_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Difference in AUC between delivered models per score date, with its standard error."""
    return metrics.auc_difference(Inputs(spark, folder).scored())


def campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and spend reached by each contact budget; writes the latest date's contact list."""
    inputs = Inputs(spark, folder)
    scored = inputs.scored()
    best = scores.best_model(scores.model_leaderboard(inputs.score_folds())).first()["Model"]
    contacts = campaigns.contact_list(scored.where(F.col("Model") == best))
    latest = scores.latest_date_rows(contacts).select("CustomerID", "Cutoff_Date", "Model", "Purchase_Probability", "Contact_Rank")
    jobs.write_table(latest, inputs.ws.path("reports", "contact_list"))
    return campaigns.campaign_reach(contacts, campaigns.spend_after(inputs.clean(), contacts))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first purchase and the share buying in each later month."""
    return campaigns.cohort_retention(Inputs(spark, folder).clean())


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between lifecycle segments from one cutoff to the next."""
    return segments.segment_transitions(Inputs(spark, folder).panel())


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against actual repeat rates in ten probability bands per model and date."""
    return scores.calibration_bands(Inputs(spark, folder).scored())


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each lifecycle segment that bought again by each day after the cutoff."""
    inputs = Inputs(spark, folder)
    return repurchase.repurchase_curve(inputs.clean(), inputs.panel(), inputs.cutoffs())


def channel_label_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whom shop lines alone miss or wrongly call lost, because they buy in the web shop."""
    dates = collect_cutoffs(calendar_of(Inputs(spark, folder).clean()))
    return channels.channel_label_gap(clean_all_channels(spark, folder), dates)


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered scores corrected by known outcomes; writes expected and actual buyers per model and date."""
    inputs = Inputs(spark, folder)
    path = inputs.ws.path("calibrated_scores")
    if not table_exists(spark, path):
        jobs.write_table(calibration.calibrated_scores(inputs.scored()), path)
    stored = spark.read.parquet(path)
    jobs.write_table(calibration.expected_buyers(stored, inputs.scored()), inputs.ws.path("reports", "expected_buyers"))
    return stored


def spend_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast spend of the next 90 days on each test date; saves the model refitted on all dates."""
    inputs = Inputs(spark, folder)
    rows_path, path = inputs.ws.path("spend_rows"), inputs.ws.path("spend_forecasts")
    jobs.write_table(forecasting.spend_rows(inputs.clean(), inputs.panel()), rows_path)
    rows = spark.read.parquet(rows_path)
    if not table_exists(spark, path):
        jobs.write_table(forecasting.spend_backtest(rows), path)
        dates = inputs.cutoffs()
        final = forecasting.model_table(spark, dates[-1:], forecasting.fit_spend_models(rows, [tuple(dates)]))
        jobs.write_table(final, inputs.ws.path("spend_model"))
    return spark.read.parquet(path)


def retraining_run(spark: SparkSession, folder: str) -> DataFrame:
    """The best delivered kind of model trained on newer labels, against the version in use."""
    inputs = Inputs(spark, folder)
    name = scores.best_model(scores.model_leaderboard(inputs.score_folds())).first()["Model"]
    return modelling.retrain(spark, inputs.panel(), name, inputs.ws.path("fits"), inputs.ws.path("model_in_use"))
