import random

import pytest
from pyspark.sql import functions as F

from rebuy.functions.metrics import THRESHOLD_GRID, grid_bucket
from rebuy.operators.metrics import best_threshold, classification_report, roc_auc, top_share_lift
from rebuy.operators.ranking import rank_within

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.3, 0.2, 0.1]


@pytest.fixture()
def scored(spark):
    rows = [("m", i + 1, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "Model string, CustomerID bigint, Target int, Purchase_Probability double")


def test_metrics_at_half(scored):
    df = scored.withColumn("Prediction", (F.col("Purchase_Probability") >= 0.5).cast("int"))
    r = classification_report(df, ["Model"]).collect()[0]
    assert (r.TP, r.FP, r.FN, r.TN) == (3, 2, 1, 4)
    assert r.Macro_F1 == pytest.approx(0.696970, abs=1e-6)
    assert r.Balanced_Accuracy == pytest.approx(0.708333, abs=1e-6)
    assert r.Recall_Class_0 == pytest.approx(0.666667, abs=1e-6)
    assert r.Recall_Class_1 == pytest.approx(0.75)
    assert r.Precision_Class_1 == pytest.approx(0.6)


def test_auc_counts_ties_half(scored):
    r = roc_auc(scored, ["Model"]).collect()[0]
    assert (r.Positives, r.Negatives) == (4, 6)
    assert r.AUC == pytest.approx(19 / 24)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([("m", 1, 1, 0.3), ("m", 2, 1, 0.4)], "Model string, CustomerID bigint, Target int, Purchase_Probability double")
    assert roc_auc(df, ["Model"]).collect()[0].AUC is None


def test_best_threshold_lowest_of_ties(scored):
    r = best_threshold(scored, ["Model"]).collect()[0]
    assert r.Selected_Threshold == 0.5599999999999999
    assert r.Macro_F1_At_Threshold == pytest.approx(0.791667, abs=1e-6)


def test_top_share(scored):
    rows = {r.Percent: r for r in top_share_lift(scored, ["Model"]).collect()}
    assert rows[0.1].Top_Rows == 1 and rows[0.1].Precision_Top == 1.0 and rows[0.1].Lift == pytest.approx(2.5)
    assert rows[0.2].Top_Rows == 2 and rows[0.2].Precision_Top == 1.0


def test_grid_bucket_equals_brute_force(spark):
    rng = random.Random(7)
    values = THRESHOLD_GRID + [t + d for t in THRESHOLD_GRID for d in (-1e-17, 1e-16, -1e-12)]
    values += [rng.random() for _ in range(2000)] + [0.0, 1.0, 0.05, 0.95, 0.049999, 0.950001]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(grid_bucket(F.col("s"))).collect()]
    want = [sum(1 for t in THRESHOLD_GRID if t <= v) for v in values]
    assert got == want


def test_rank_within_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 5)) for g in ("a", "b", "c") for i in range(300)]
    rows += [("hot", i, rng.randint(0, 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id bigint, v int")
    got = {(r.g, r.id): r["rank"] for r in rank_within(df, ["g"], ["v", "id"], partitions=7).collect()}
    for g in ("a", "b", "c", "hot"):
        ordered = sorted((v, i) for gg, i, v in rows if gg == g)
        for pos, (v, i) in enumerate(ordered, start=1):
            assert got[(g, i)] == pos
