"""Score outcomes under any order of arrival, live against final snapshots, and explained scores."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from rebuy.operators.cleaning import clean_lines
from rebuy.operators.drift import late_data_skew
from rebuy.operators.folds import design_matrix
from rebuy.operators.models import ModelSettings
from rebuy.operators.snapshots import build_panel, window_purchase_gaps
from rebuy.plans import modelling
from rebuy.schema import BOOSTED, FOREST, LANDED_SCHEMA, LOGISTIC, MODEL_FEATURES, MODELS
from rebuy.streaming.activity import run_until_caught_up
from rebuy.streaming.outcomes import SCORES_DDL, score_outcomes, start_score_outcomes
from tests.conftest import raw_lines, ts
from tests.test_incremental_streaming import _landed_rows, _multiset

# Invented purchases and scores around one cutoff, 2022-03-31.
LINES = [
    ("1", 1, "2022-03-31 00:00", 7),  # at the cutoff itself: too early
    ("2", 1, "2022-03-31 09:30", 7),
    ("3", 1, "2022-04-02 08:00", 7),
    ("4", 1, "2022-06-29 00:00", 8),  # the last instant that counts
    ("5", 1, "2022-06-29 00:01", 9),
    ("C6", -1, "2022-04-05 10:00", 9),
    ("7C", 1, "2022-04-05 10:00", 9),
]
SCORES = [(c, "2022-03-31", m, p, at) for c in (7, 8, 9, 10) for m, p, at in (("A", 0.5, "2022-04-01 00:00"), ("A", 0.7, "2022-04-02 00:00"), ("B", None, "2022-04-02 00:00"))]
WANT = [
    (7, dt.date(2022, 3, 31), "A", 0.7, ts("2022-03-31 09:30"), 0),
    (8, dt.date(2022, 3, 31), "A", 0.7, ts("2022-06-29 00:00"), 90),
    (9, dt.date(2022, 3, 31), "A", 0.7, None, None),
    (10, dt.date(2022, 3, 31), "A", 0.7, None, None),
]


def _land(spark, folder, part, lines, scores):
    rows = [(inv, "S", "item", qty, ts(when), 1.0, cust, "UK", ts(when)) for inv, qty, when, cust in lines]
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/lines/{part}")
    rows = [(c, dt.date.fromisoformat(d), m, p, ts(at)) for c, d, m, p, at in scores]
    spark.createDataFrame(rows, SCORES_DDL).coalesce(1).write.parquet(f"{folder}/scores/{part}")


def test_outcomes_do_not_depend_on_arrival(spark, scratch_dir):
    orders = {
        "together": [(LINES, SCORES)],
        "lines first": [(LINES, []), ([], SCORES)],
        "late lines, repeats": [(LINES[2:3], SCORES[::2]), (LINES[::-1], SCORES[1::2]), (LINES[:2], SCORES)],
    }
    for name, deliveries in orders.items():
        folder = os.path.join(scratch_dir, name.replace(" ", "_").replace(",", ""))
        for part, (lines, scores) in enumerate(deliveries):
            _land(spark, folder, part, lines, scores)
            # Every delivery is a restart from the same checkpoint.
            run_until_caught_up([start_score_outcomes(spark, f"{folder}/scores/*", f"{folder}/lines/*", f"{folder}/state")])
        assert sorted(map(tuple, score_outcomes(spark, f"{folder}/state").collect())) == WANT, name


def test_live_snapshots_hold_only_what_had_landed(spark):
    late = F.col("InvoiceDate") + F.expr("INTERVAL 25 DAYS")
    raw = spark.createDataFrame(_landed_rows(), LANDED_SCHEMA)
    clean = clean_lines(raw.withColumn("loaded_at", F.when(F.crc32("InvoiceNo") % 3 == 0, late).otherwise(F.col("loaded_at")))).cache()
    cutoffs = [dt.date(2022, 6, 30), dt.date(2022, 9, 30)]
    found = {(r.Cutoff_Date, r.Feature): r for r in late_data_skew(clean, cutoffs).collect()}
    assert len(found) == len(cutoffs) * len(MODEL_FEATURES)
    for c in cutoffs:
        landed = clean.where(F.col("loaded_at") <= F.lit(c.isoformat()).cast("timestamp_ntz"))
        known, final = ({r.CustomerID: r for r in build_panel(lines, [c]).collect()} for lines in (landed, clean))
        assert set(known) <= set(final)
        for f in MODEL_FEATURES:
            pairs = [(float(known[k][f]), float(final[k][f])) for k in known]
            r = found[c, f]
            assert (r.Final_Customers, r.Missing_Customers) == (len(final), len(final) - len(known))
            assert r.Changed_Customers == sum(abs(a - b) > 1e-9 * max(abs(a), abs(b)) for a, b in pairs)
            assert math.isclose(r.Mean_Known, sum(a for a, _ in pairs) / len(pairs), rel_tol=1e-9)
            assert math.isclose(r.Mean_Final, sum(b for _, b in pairs) / len(pairs), rel_tol=1e-9)
    assert any(r.Changed_Customers for r in found.values()) and not found[cutoffs[0], "Cutoff_Month"].Changed_Customers


def _panel(spark, dates, rows=60):
    """Random inputs, with a label that follows the first of them."""
    columns = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in MODEL_FEATURES]
    frame = spark.range(rows * len(dates)).select(
        F.col("id").alias("CustomerID"), F.element_at(F.array(*map(F.lit, dates)), (F.col("id") % len(dates) + 1).cast("int")).alias("Cutoff_Date"), *columns
    )
    return frame.withColumn("Target", (F.col(MODEL_FEATURES[0]) + F.pmod(F.xxhash64("CustomerID"), F.lit(60)) > 80).cast("int")).cache()


def test_reasons_add_up_to_the_score(spark):
    rows = modelling.score_reasons(_panel(spark, [dt.date(2022, m, 28) for m in (1, 2, 3)])).collect()
    by_customer = {}
    for r in rows:
        assert r.Cutoff_Date == dt.date(2022, 3, 28)
        by_customer.setdefault(r.CustomerID, []).append(r)
    assert len(by_customer) == 60
    rest = []
    for reasons in by_customer.values():
        reasons.sort(key=lambda r: r.Reason_Rank)
        effects = [abs(r.Contribution) for r in reasons]
        assert [r.Reason_Rank for r in reasons] == list(range(1, 16)) and effects == sorted(effects, reverse=True)
        p = reasons[0].Purchase_Probability
        rest.append(math.log(p / (1 - p)) - sum(r.Contribution for r in reasons))
    # What is left is the intercept, the same for everyone.
    assert max(rest) - min(rest) < 1e-6


QUICK = ModelSettings(forest_trees=5, boosted_rounds=3, logistic_max_iter=20)


def test_tuning_compares_nine_settings_without_leakage(spark, scratch_dir):
    dates = [dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 4, 30), dt.date(2022, 5, 31)]
    rows = modelling.tune_models(spark, _panel(spark, dates), f"{scratch_dir}/scores", QUICK).collect()
    assert sorted((r.Model, r.Setting) for r in rows) == sorted([(LOGISTIC, s) for s in (0.1, 1.0, 10.0)] + [(FOREST, s) for s in (4.0, 8.0, 12.0)] + [(BOOSTED, s) for s in (2.0, 3.0, 5.0)])
    # Only the first two dates end their 90 days by the last one.
    assert {(r.Train_Rows, r.Test_Rows) for r in rows} == {(120, 60)}
    for name in MODELS:
        mine = [r for r in rows if r.Model == name]
        best = min(mine, key=lambda r: (-r.Macro_F1, r.Setting))
        assert [r.Setting for r in mine if r.Best] == [best.Setting]
    assert all(r.AUC > 0.6 for r in rows)


def test_purged_folds_with_the_same_training_dates_share_a_fit(spark, scratch_dir, monkeypatch):
    # 90 days before 31 March and before 30 April lies the same last month end.
    dates = [dt.date(2022, 11, 30), dt.date(2022, 12, 31), dt.date(2023, 1, 31), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]
    panel = _panel(spark, dates)
    plan = dict(modelling.fold_plan(panel, 90))
    assert plan[dates[3]] == plan[dates[4]] == dates[:2]
    fits, plain_fit = [], modelling.fit_model
    monkeypatch.setattr(modelling, "fit_model", lambda name, rows, settings: fits.append(name) or plain_fit(name, rows, settings))
    predictions, info = modelling.backtest(spark, panel, scratch_dir, [LOGISTIC, BOOSTED], purge_days=90, settings=QUICK)
    assert len(fits) == 2 * len(set(map(tuple, plan.values())))
    assert predictions.count() == 2 * 60 * len(plan) and info.count() == 2 * len(plan)


def test_refit_scores_with_its_saved_threshold(spark, scratch_dir):
    panel = _panel(spark, [dt.date(2022, 1, 31), dt.date(2022, 2, 28)])
    row = modelling.refit_and_save(spark, panel, FOREST, scratch_dir, QUICK).first()
    assert (row.Train_Rows, row.Train_Cutoffs) == (120, 2)
    scored = modelling.score_with_saved(spark, scratch_dir, panel).collect()
    assert len(scored) == 120 and {r.Selected_Threshold for r in scored} == {row.Selected_Threshold}
    assert all(r.Prediction == (r.Purchase_Probability >= row.Selected_Threshold) for r in scored)


def test_design_matrix_keeps_the_order_of_inputs(spark):
    panel = _panel(spark, [dt.date(2022, 1, 31)], rows=3)
    for got, row in zip(design_matrix(panel).orderBy("CustomerID").collect(), panel.orderBy("CustomerID").collect()):
        assert got.Features == [row[f] for f in MODEL_FEATURES] and got.Target == row.Target


def test_gaps_between_purchase_invoices(spark):
    rows = [("1", "A", 1, "2022-03-01 10:00", 1.0, 5), ("2", "A", 1, "2022-03-04 09:00", 1.0, 5), ("3", "A", 1, "2022-03-04 09:00", 1.0, 5), ("C4", "A", -1, "2022-03-05 09:00", 1.0, 5)]
    gaps = window_purchase_gaps(clean_lines(raw_lines(spark, rows)), [dt.date(2022, 3, 31)])
    assert _multiset(gaps, ["InvoiceNo", "Days_Between"]) == [("1", None), ("2", 2), ("3", 0)]
