"""Stored tables, CSV input and shared model fits."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rebuy.operators.approx import window_distinct_counts
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.models import ModelSettings
from rebuy.plans import modelling
from rebuy.plans.jobs import write_table
from rebuy.plans.workspace import input_fingerprint, table_exists
from rebuy.schema import LOGISTIC, MODEL_FEATURES
from rebuy.sources.invoices import read_invoice_lines
from tests.conftest import raw_lines


def test_unfinished_table_is_replaced(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.range(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert not table_exists(spark, path)
    write_table(spark.range(100), path)
    assert spark.read.parquet(path).count() == 100
    write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 100


def test_new_files_change_the_fingerprint_at_once(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    before = input_fingerprint(spark, scratch_dir)
    spark.range(3).write.mode("append").parquet(f"{scratch_dir}/invoice_lines.parquet")
    assert input_fingerprint(spark, scratch_dir) != before


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/lines.csv"
    with open(path, "w") as f:
        f.write("StockCode,InvoiceNo,Extra,CustomerID,Quantity,InvoiceDate,UnitPrice,Country,Description\n")
        f.write("A1,100,x,17850.0,2,2011-01-01 10:00:00,2.5,UK,cup\nB2,101,x,,two,2011-01-02 10:00:00,1,UK,pot\n")
    rows = read_invoice_lines(spark, path, "csv").orderBy("InvoiceNo").collect()
    assert (rows[0].InvoiceNo, rows[0].StockCode, rows[0].CustomerID, rows[0].Quantity) == ("100", "A1", 17850, 2)
    assert rows[0].InvoiceDate == dt.datetime(2011, 1, 1, 10) and rows[1].CustomerID is None and rows[1].Quantity is None


def test_a_window_of_returns_counts_zero(spark):
    clean = clean_lines(raw_lines(spark, [("C1", "A", -1, "2011-03-01 10:00", 5.0, 1)]).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    rows = window_distinct_counts(clean, [dt.date(2011, 3, 31)]).collect()
    assert [(r.Approx_Products, r.Approx_Buyers) for r in rows] == [(0.0, 0.0)]


def test_backtests_share_fits_by_training_dates(spark, scratch_dir, monkeypatch):
    dates = [dt.date(2022, m, 28) for m in range(1, 8)]
    columns = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in MODEL_FEATURES]
    panel = spark.range(700).select(
        F.col("id").alias("CustomerID"), F.element_at(F.array(*map(F.lit, dates)), (F.col("id") % 7 + 1).cast("int")).alias("Cutoff_Date"),
        F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("Target"), *columns,
    ).cache()
    fits = []
    plain_fit = modelling.fit_model
    monkeypatch.setattr(modelling, "fit_model", lambda name, rows, settings: fits.append(name) or plain_fit(name, rows, settings))
    shared = {"fits_dir": f"{scratch_dir}/fits", "settings": ModelSettings(logistic_max_iter=5)}
    modelling.backtest(spark, panel, f"{scratch_dir}/last", [LOGISTIC], latest_only=True, **shared)
    assert len(fits) == 1
    plain, _ = modelling.backtest(spark, panel, f"{scratch_dir}/plain", [LOGISTIC], **shared)
    assert len(fits) == 6 and plain.count() == 600
    purged, info = modelling.backtest(spark, panel, f"{scratch_dir}/purged", [LOGISTIC], purge_days=90, **shared)
    assert len(fits) == 6 and purged.count() > 0 and info.count() < 6


def test_folds_of_a_model_are_scored_together_with_their_own_thresholds(spark, scratch_dir):
    dates = [dt.date(2022, m, 28) for m in (1, 2, 3)]
    columns = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in MODEL_FEATURES]
    panel = spark.range(240).select("id", *columns).select(
        F.col("id").alias("CustomerID"), F.element_at(F.array(*map(F.lit, dates)), (F.col("id") % 3 + 1).cast("int")).alias("Cutoff_Date"),
        (F.col(MODEL_FEATURES[0]) + F.col("id") % 40 > 70).cast("int").alias("Target"), *MODEL_FEATURES,
    ).cache()
    predictions, info = modelling.backtest(spark, panel, f"{scratch_dir}/out", [LOGISTIC], fits_dir=f"{scratch_dir}/fits")
    # One table of predictions and one of fold sizes, however many folds there are.
    assert len(os.listdir(f"{scratch_dir}/out/logistic_regression")) == 2
    found = {r.Test_Cutoff: r for r in info.collect()}
    used = {(r.Cutoff_Date, r.Selected_Threshold) for r in predictions.collect()}
    assert predictions.count() == 160 and used == {(d, r.Train_Selected_Threshold) for d, r in found.items()}
    for test, trains in (dates[1], dates[:1]), (dates[2], dates[:2]):
        rows = panel.where(F.col("Cutoff_Date").isin(trains))
        alone = modelling.train_threshold(modelling.score(modelling.fit_model(LOGISTIC, rows)[0], rows))
        assert (found[test].Train_Selected_Threshold, found[test].Train_Macro_F1_At_Threshold) == alone
        assert (found[test].Train_Cutoffs, found[test].Train_Customers) == (len(trains), 80 * len(trains))
