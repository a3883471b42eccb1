import datetime as dt
import re

import pytest

from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar
from rebuy.operators.cleaning import clean_lines
from rebuy.operators.snapshots import build_panel, snapshot_facts
from tests.conftest import EDGE_ROWS, raw_lines

EXPECTED = {
    # customer: values in panel column order after the keys
    1: dict(Cutoff_Month=3, Recency=0, Frequency=3, Net_Monetary=55, Gross_Monetary=60, Gross_Quantity=8,
            Unique_Products=3, Avg_Basket_Size=1.25, Mean_Quantity_Per_Invoice=2, Mean_Spend_Per_Invoice=15,
            Diversity_Score=0.375, Purchase_Interval_Mean=59.5, Purchase_Interval_Std=0.707107,
            Recency_vs_Cadence=0, Freq_Last_60D=2, Freq_Last_90D=2, Spend_Last_60D=40, Spend_Last_90D=40,
            Lifetime_Days=120, Customer_Age_Ratio=0, Target=1),
    2: dict(Cutoff_Month=3, Recency=150, Frequency=0, Net_Monetary=-15, Gross_Monetary=0, Gross_Quantity=0,
            Unique_Products=0, Avg_Basket_Size=1, Mean_Quantity_Per_Invoice=0, Mean_Spend_Per_Invoice=0,
            Diversity_Score=0, Purchase_Interval_Mean=120, Purchase_Interval_Std=0,
            Recency_vs_Cadence=1.239669, Freq_Last_60D=0, Freq_Last_90D=0, Spend_Last_60D=0, Spend_Last_90D=0,
            Lifetime_Days=120, Customer_Age_Ratio=1.239669, Target=0),
    3: dict(Cutoff_Month=3, Recency=91, Frequency=1, Net_Monetary=-2, Gross_Monetary=14, Gross_Quantity=3,
            Unique_Products=1, Avg_Basket_Size=1, Mean_Quantity_Per_Invoice=1.5, Mean_Spend_Per_Invoice=7,
            Diversity_Score=0.333332, Purchase_Interval_Mean=120, Purchase_Interval_Std=0,
            Recency_vs_Cadence=0.752066, Freq_Last_60D=0, Freq_Last_90D=0, Spend_Last_60D=0, Spend_Last_90D=0,
            Lifetime_Days=91, Customer_Age_Ratio=0.989130, Target=1),
    4: dict(Cutoff_Month=3, Recency=15, Frequency=1, Net_Monetary=14, Gross_Monetary=14, Gross_Quantity=2,
            Unique_Products=1, Avg_Basket_Size=2, Mean_Quantity_Per_Invoice=2, Mean_Spend_Per_Invoice=14,
            Diversity_Score=0.499998, Purchase_Interval_Mean=120, Purchase_Interval_Std=0,
            Recency_vs_Cadence=0.123967, Freq_Last_60D=1, Freq_Last_90D=1, Spend_Last_60D=14, Spend_Last_90D=14,
            Lifetime_Days=15, Customer_Age_Ratio=0.9375, Target=0),
}


def test_edge_calendar_is_single_cutoff(spark):
    clean = clean_lines(raw_lines(spark, EDGE_ROWS))
    assert collect_cutoffs(cutoff_calendar(clean)) == [dt.date(2011, 3, 31)]


def test_edge_panel_matches_hand_computed_values(spark):
    clean = clean_lines(raw_lines(spark, EDGE_ROWS))
    panel = build_panel(clean, [dt.date(2011, 3, 31)])
    rows = {r["CustomerID"]: r.asDict() for r in panel.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    for cust, expected in EXPECTED.items():
        for col, value in expected.items():
            assert rows[cust][col] == pytest.approx(value, abs=1e-6), (cust, col)
        assert rows[cust]["Cutoff_Date"] == dt.date(2011, 3, 31)


def test_invoices_at_one_time_give_zero_gaps(spark):
    rows = [
        ("1", "A", 1, "2011-03-01 10:00", 5.0, 7),
        ("2", "B", 1, "2011-03-01 10:00", 5.0, 7),
        ("3", "A", 1, "2011-03-11 09:00", 5.0, 8),
        ("4", "A", 1, "2011-03-11 09:00", 5.0, 8),
        ("5", "A", 1, "2011-03-21 12:00", 5.0, 8),
        ("9", "A", 1, "2011-04-20 10:00", 5.0, 7),
    ]
    clean = clean_lines(raw_lines(spark, rows))
    got = {r.CustomerID: r for r in build_panel(clean, [dt.date(2011, 3, 31)]).collect()}
    assert got[7].Purchase_Interval_Mean == 0.0 and got[7].Purchase_Interval_Std == 0.0
    # Gaps 0 and 10 (10 days 3 hours): mean 5, sample deviation 7.0710678.
    assert got[8].Purchase_Interval_Mean == pytest.approx(5.0)
    assert got[8].Purchase_Interval_Std == pytest.approx(7.0710678, abs=1e-6)


def test_lines_without_derived_columns_give_the_same_panel(spark):
    clean = clean_lines(raw_lines(spark, EDGE_ROWS))
    bare = clean.drop("Is_Return", "Gross_Spend", "Return_Amount", "Gross_Quantity", "Return_Quantity", "Line_Amount")
    cutoff = [dt.date(2011, 3, 31)]
    want = sorted(tuple(r) for r in build_panel(clean, cutoff).collect())
    assert sorted(tuple(r) for r in build_panel(bare, cutoff).collect()) == want


def test_calendar_fails_without_a_supported_cutoff(spark):
    from rebuy.operators.calendar import NoCutoffError

    rows = [("1", "A", 1, "2011-03-01 10:00", 5.0, 1), ("2", "A", 1, "2011-03-20 10:00", 5.0, 1)]
    clean = clean_lines(raw_lines(spark, rows))
    with pytest.raises(NoCutoffError):
        collect_cutoffs(cutoff_calendar(clean))


def test_scan_reads_only_the_dates_of_the_windows(spark, scratch_dir, capsys):
    clean_lines(raw_lines(spark, EDGE_ROWS)).write.parquet(f"{scratch_dir}/clean")
    build_panel(spark.read.parquet(f"{scratch_dir}/clean"), [dt.date(2011, 3, 31)]).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(pushed) >= 2 and all("GreaterThanOrEqual(InvoiceDate" in line for line in pushed)


def test_rows_repeated_for_every_cutoff_are_not_shuffled(spark):
    facts = snapshot_facts(clean_lines(raw_lines(spark, EDGE_ROWS)), [dt.date(2022, 3, 31), dt.date(2022, 4, 30)])
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", facts._jdf.queryExecution().executedPlan().toString())
    assert any("InvoiceNo" in keys for keys in shuffles)
    # After a row is repeated, only the finished numbers of a customer and cutoff may move.
    assert not [keys for keys in shuffles if "Cutoff_Date" in keys and re.search("InvoiceNo|StockCode|purchase_time", keys)]
