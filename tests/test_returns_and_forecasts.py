"""Returns matched to purchases, repurchase curves, channel gaps, calibrated scores, spend forecasts and retraining."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators.calibration import calibrated_scores
from rebuy.operators.channels import channel_label_gap
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.repurchase import repurchase_curve
from rebuy.operators.segments import with_segment
from rebuy.operators.snapshots import build_panel
from rebuy.plans import forecasting, modelling
from rebuy.plans.versions import VersionedTable
from rebuy.schema import LOGISTIC, MODEL_FEATURES
from tests.conftest import raw_lines
from tests.test_outcomes_and_drift import QUICK, _panel


def _random_rows(seed, count=600):
    """Invented sales and returns of few customers and products, with many equal times."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        when = dt.datetime(2022, 1, 1) + dt.timedelta(hours=12 * rng.randrange(800))
        back = rng.random() < 0.3
        invoice = f"C{rng.randrange(90)}" if back else rng.choice([f"{rng.randrange(90)}", f"{rng.randrange(90)}C"])
        units = -rng.randrange(1, 9) if back else rng.choice([1, 2, 3, 7, -1])
        rows.append((invoice, rng.choice(["a1", "A1", "B2"]), units, when.strftime("%Y-%m-%d %H:%M"), rng.choice([1.25, 3.5]), rng.randrange(1, 7)))
    return rows + rows[:20]


def test_repurchase_curve_follows_every_row_to_its_end(spark):
    clean = clean_lines(raw_lines(spark, _random_rows(2, 150))).cache()
    cutoffs = [dt.date(2022, 4, 30), dt.date(2022, 7, 31), dt.date(2022, 12, 31)]
    panel = build_panel(clean, cutoffs).cache()
    lines = clean.collect()
    end = max(r.InvoiceDate for r in lines)
    leaving = defaultdict(list)
    for row in with_segment(panel).collect():
        start = dt.datetime.combine(row.Cutoff_Date, dt.time())
        later = [r.InvoiceDate for r in lines if r.CustomerID == row.CustomerID and r.InvoiceDate > start and r.Quantity > 0 and "C" not in r.InvoiceNo]
        leaving[row.Segment].append(((min(later, default=end) - start).days, bool(later)))
    want = {}
    for segment, rows in leaving.items():
        stayed = 1.0
        for day in range(max(d for d, _ in rows) + 1):
            risk, bought = sum(d >= day for d, _ in rows), sum(d == day and b for d, b in rows)
            stayed *= 1 - bought / risk
            want[segment, day] = (risk, bought, 1 - stayed)
    got = {(r.Segment, r.Day): r for r in repurchase_curve(clean, panel, cutoffs).collect()}
    assert got.keys() == want.keys()
    for key, (risk, bought, share) in want.items():
        assert (got[key].At_Risk, got[key].Bought) == (risk, bought) and math.isclose(got[key].Share_Bought_Again, share, abs_tol=1e-12)


def test_channel_gap_equals_the_difference_of_two_panels(spark):
    lines = clean_lines(raw_lines(spark, _random_rows(3, 120)))
    lines = lines.withColumn("Channel", F.when(F.crc32("InvoiceNo") % 3 == 0, "shop").otherwise("web")).cache()
    cutoffs = [dt.date(2022, 4, 30), dt.date(2022, 7, 31), dt.date(2030, 1, 31)]
    found = {r.Cutoff_Date: r for r in channel_label_gap(lines, cutoffs).collect()}
    assert sorted(found) == cutoffs and found[cutoffs[2]].All_Customers == 0
    for c in cutoffs[:2]:
        shop, both = ({r.CustomerID: r.Target for r in build_panel(part, [c]).collect()} for part in (lines.where("Channel = 'shop'"), lines))
        missed = sum(both[k] > shop[k] for k in shop)
        assert tuple(found[c])[1:] == (len(shop), len(both), len(both) - len(shop), sum(shop.values()), sum(both.values()), missed)


def _least_squares(points):
    """Never-falling fit of (score, label) pairs by pooling neighbours that fall."""
    by_score = defaultdict(list)
    for score, label in points:
        by_score[score].append(label)
    pools = []
    for score in sorted(by_score):
        pools.append([[score], len(by_score[score]), sum(by_score[score])])
        while len(pools) > 1 and pools[-2][2] / pools[-2][1] >= pools[-1][2] / pools[-1][1]:
            scores, n, total = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + n, pools[-1][2] + total]
    return [(score, total / n) for scores, n, total in pools for score in scores]


def test_scores_are_calibrated_by_known_outcomes_only(spark):
    rng = random.Random(4)
    dates = [dt.date(2022, 10, 31), dt.date(2022, 11, 30), dt.date(2023, 1, 31), dt.date(2023, 3, 31)]
    rows = [(c, d, m, round(p, 2), int(rng.random() < p * p)) for d in dates for m in "AB" for c in range(80) for p in [rng.random()]]
    scored = spark.createDataFrame(rows, "CustomerID bigint, Cutoff_Date date, Model string, Purchase_Probability double, Target int")
    got = calibrated_scores(scored).collect()
    assert Counter(r.Cutoff_Date for r in got) == {dates[2]: 160, dates[3]: 160}
    for r in got:
        known = [(p, t) for _, d, m, p, t in rows if m == r.Model and d + dt.timedelta(days=90) <= r.Cutoff_Date]
        scores, rates = zip(*_least_squares(known))
        assert math.isclose(r.Calibrated_Probability, np.interp(r.Purchase_Probability, scores, rates), abs_tol=1e-9)
    assert calibrated_scores(scored.where(F.col("Cutoff_Date") < F.lit(dates[2]))).count() == 0


def test_spend_models_are_at_their_minimum(spark):
    dates = [dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 6, 30), dt.date(2022, 7, 31)]
    panel = _panel(spark, dates).withColumn(MODEL_FEATURES[3], F.lit(5.0))
    spend = F.when(F.col("Cutoff_Date") == F.lit(dates[0]), 0).otherwise(F.col(MODEL_FEATURES[0]) * F.pmod(F.xxhash64("CustomerID"), F.lit(90)))
    rows = panel.withColumn("Actual_Spend", spend.cast("decimal(38,4)")).cache()
    nothing, two, every = forecasting.fit_spend_models(rows, [tuple(dates[:1]), tuple(dates[:2]), tuple(dates)])
    assert nothing.intercept is None
    for model, days in ((two, dates[:2]), (every, dates)):
        train = rows.where(F.col("Cutoff_Date").isin(days)).toPandas()
        x = train[MODEL_FEATURES].to_numpy(float)
        x = np.sign(x) * np.log1p(np.abs(x))
        spread = x.std(axis=0)
        z = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) == 0, 1, spread)
        actual, effects = train["Actual_Spend"].to_numpy(float), np.array(model.coefficients)
        expected = np.exp(model.intercept + z @ effects)
        assert math.isclose(expected.sum(), actual.sum(), rel_tol=1e-9)
        assert np.abs(z.T @ (expected - actual) + effects).max() < 1e-6 * actual.sum()
    forecasts = forecasting.spend_backtest(rows).collect()
    assert Counter(r.Cutoff_Date for r in forecasts) == {dates[2]: 60, dates[3]: 60}
    assert all(r.Expected_Spend > 0 for r in forecasts)
    only_first = forecasting.spend_backtest(rows.where(F.col("Cutoff_Date").isin([dates[0], dates[2]]))).collect()
    assert len(only_first) == 60 and {r.Expected_Spend for r in only_first} == {0.0}


def test_retraining_keeps_the_better_version(spark, scratch_dir):
    dates = [dt.date(2022, 1, 31), dt.date(2022, 3, 31), dt.date(2022, 5, 31), dt.date(2022, 8, 31)]
    rows = modelling.retrain(spark, _panel(spark, dates), LOGISTIC, f"{scratch_dir}/fits", f"{scratch_dir}/model", QUICK).collect()
    current, retrained = sorted(rows)
    assert (current.Version, current.Train_Cutoffs, current.Train_Rows) == ("Current", 1, 60)
    assert (retrained.Version, retrained.Train_Cutoffs, retrained.Train_Rows, retrained.Test_Rows) == ("Retrained", 3, 180, 60)
    better = retrained.Macro_F1 > current.Macro_F1
    assert (current.Kept, retrained.Kept) == (int(not better), int(better))
    saved = VersionedTable(spark, f"{scratch_dir}/model").current()
    assert spark.read.parquet(f"{saved.path}/fit").first().Train_Customers == (180 if better else 60)
    with pytest.raises(ValueError, match="no training date"):
        modelling.retrain(spark, _panel(spark, dates[1:]), LOGISTIC, f"{scratch_dir}/fits2", f"{scratch_dir}/model2", QUICK)
