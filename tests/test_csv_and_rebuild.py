"""Importing headered CSV files, and rebuilding stored tables."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from rebuy.__main__ import main
from rebuy.plans.jobs import csv_import_job, read_snapshots
from rebuy.plans.rebuild import build_tables, compare_panels, rebuild_report
from rebuy.plans.versions import VersionedTable
from rebuy.schema import PANEL_COLUMNS
from tests.conftest import EDGE_ROWS, raw_lines

WEB = '''Country,"CustomerID",UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo
UK,17.0,2.5,2021-03-01 10:00:00, 3 ,"two
lines, ""quoted""",A1,  100
UK,18,nan,2021-03-01 10:00:00,1,no price,A1,101
,19.0,1,2021-03-01 10:00:00,1,,"",102
UK,19.5,1,2021-02-30 10:00:00,many,all wrong,A1,103
'''
SHOP = """InvoiceNo,note,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,note
C200,x,B2,back,-1,2021-03-02 11:30:00,4.25,17.0,UK,y
"""


def _file(folder, name, text, opened=open):
    os.makedirs(folder, exist_ok=True)
    with opened(f"{folder}/{name}", "wt", encoding="utf-8") as f:
        f.write(text)


def test_files_of_differing_layouts_make_one_table(spark, scratch_dir):
    _file(f"{scratch_dir}/in", "web.csv", WEB)
    _file(f"{scratch_dir}/in/more", "shop.csv.gz", SHOP, gzip.open)
    _file(f"{scratch_dir}/in", "bom.csv", "﻿" + SHOP.replace("C200", "300"))
    _file(f"{scratch_dir}/in", "empty.csv", "")
    clean = csv_import_job(spark, [f"{scratch_dir}/in"], f"{scratch_dir}/clean", f"{scratch_dir}/bad")
    rows = {r.InvoiceNo: r for r in clean.collect()}
    assert set(rows) == {"100", "102", "C200", "300"} and clean.count() == 4
    assert rows["100"].Description == 'two\nlines, "quoted"' and rows["100"].Quantity == 3 and rows["100"].CustomerID == 17
    assert (rows["102"].StockCode, rows["102"].Description, rows["102"].Country) == ("nan", "nan", "nan")
    assert rows["C200"].Is_Return == 1 and rows["C200"].InvoiceDate == dt.datetime(2021, 3, 2, 11, 30)
    bad = spark.read.parquet(f"{scratch_dir}/bad").collect()
    assert len(bad) == 1 and bad[0].Failed_Columns == "Quantity,InvoiceDate,CustomerID"
    assert "many" in tuple(bad[0]) and "2021-02-30 10:00:00" in tuple(bad[0])


def _landed(spark, rows):
    return raw_lines(spark, rows).withColumn("loaded_at", F.col("InvoiceDate"))


def test_only_a_forced_run_replaces_both_tables(spark, scratch_dir):
    early = _landed(spark, [r for r in EDGE_ROWS if r[0] not in ("102", "2C1", "C200")])
    late = _landed(spark, EDGE_ROWS)
    first = build_tables(spark, early, scratch_dir)
    same = build_tables(spark, late, scratch_dir)
    assert (same.clean, same.panel) == (first.clean, first.panel)
    report = rebuild_report(spark, late, scratch_dir).collect()
    assert [(r.Stored_Rows, r.Rebuilt_Rows, r.Added_Rows, r.Removed_Rows, r.Changed_Rows) for r in report] == [(3, 4, 1, 0, 1)]
    after = build_tables(spark, early, scratch_dir)
    assert after.clean.number == after.panel.number == 2 and after.panel.built_from == after.clean.token
    fresh = build_tables(spark, late, f"{scratch_dir}/fresh")
    rows = [sorted(map(tuple, read_snapshots(spark, t.panel.path).select(*PANEL_COLUMNS).collect())) for t in (after, fresh)]
    assert rows[0] == rows[1]


def test_a_panel_follows_its_clean_table(spark, scratch_dir):
    raw = _landed(spark, EDGE_ROWS)
    first = build_tables(spark, raw, scratch_dir)
    clean = VersionedTable(spark, f"{scratch_dir}/clean")
    with pytest.raises(RuntimeError):
        clean.replace(lambda path: (_ for _ in ()).throw(RuntimeError("stopped half-way")))
    assert clean.current() == first.clean
    clean.replace(lambda path: spark.read.parquet(first.clean.path).write.parquet(path))
    assert build_tables(spark, raw, scratch_dir).panel.number == 2


def test_panels_compare_row_by_row(spark):
    def panel(rows):
        frame = spark.createDataFrame(rows, "CustomerID bigint, Cutoff_Date date, Target int, x double")
        return frame.select("CustomerID", "Cutoff_Date", "Target", *[F.col("x").alias(c) for c in PANEL_COLUMNS if c not in frame.columns])

    a, b = dt.date(2021, 1, 31), dt.date(2021, 2, 28)
    old = panel([(1, a, 0, 5.0), (2, a, 1, 5.0), (3, a, 0, 1e12), (4, a, 0, 0.0)])
    new = panel([(1, a, 1, 5.0), (3, a, 0, 1e12 + 1), (4, a, 0, 1e-30), (5, b, 0, 1.0)])
    report = sorted(map(tuple, compare_panels(old, new).collect()))
    assert report == [(a, 4, 3, 0, 1, 1, 1), (b, 0, 1, 1, 0, 0, 0)]


def test_force_from_the_command_line(spark, scratch_dir, capsys):
    _landed(spark, EDGE_ROWS).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    command = ["rebuild", scratch_dir, "--tables", f"{scratch_dir}/tables"]
    assert main(command) == 0 and "panel:" in capsys.readouterr().out
    assert main([*command, "--force"]) == 0 and "Rebuilt_Rows" in capsys.readouterr().out
    assert VersionedTable(spark, f"{scratch_dir}/tables/clean").current().number == 2
