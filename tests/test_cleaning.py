"""Cleaning rules and text-export parsing on small made-up rows."""

import datetime as dt

import pytest

from rebuy.operators.cleaning import (
    clean_lines,
    duplicate_lines,
    line_quality,
    parse_text_lines,
    quarantined_text_lines,
    typed_text_lines,
)
from rebuy.schema import TEXT_SCHEMA
from tests.conftest import raw_lines

# Export rows made up for the test: (invoice, quantity, date, price, customer, expected failure).
TEXT_ROWS = [
    ("1", " 3 ", "2022-05-01 10:00:00", "2.50", "10100655.0", ""),
    ("2", "\t-4 ", " 2022-05-01 10:00:00", "nan", "", ""),
    ("3", "1O", "2022-05-01 10:00:00", "2.50", "10100655.0", "Quantity"),
    ("4", "", "2022-05-01 10:00:00", "2.50", "10100655.0", "Quantity"),
    ("5", "2", "2022-02-30 10:00:00", "2.50", "10100655.0", "InvoiceDate"),
    ("6", "2", "", "2.50", "10100655.0", "InvoiceDate"),
    ("7", "2", "2022-05-01 10:00:00", "NaN", "nan", ""),
    ("8", "2", "2022-05-01 10:00:00", "abc", "10100655.0", "UnitPrice"),
    ("9", "2", "2022-05-01 10:00:00", "-3.5", "10100655.5", "CustomerID"),
    ("10", "2", "2022-05-01", "", "x", "InvoiceDate,CustomerID"),
]


@pytest.fixture()
def parsed(spark):
    rows = [(inv, "A", "item", q, d, p, c, "UK") for inv, q, d, p, c, _ in TEXT_ROWS]
    return parse_text_lines(spark.createDataFrame(rows, TEXT_SCHEMA))


def test_bad_rows_are_quarantined_with_their_columns(parsed):
    failed = {r.InvoiceNo: r.Failed_Columns for r in quarantined_text_lines(parsed).collect()}
    assert failed == {inv: why for inv, *_, why in TEXT_ROWS if why}


def test_good_rows_are_typed(parsed):
    got = {r.InvoiceNo: r for r in typed_text_lines(parsed).collect()}
    assert sorted(got) == ["1", "2", "7"]
    assert got["1"].Quantity == 3 and got["1"].UnitPrice == 2.5 and got["1"].CustomerID == 10100655
    assert got["1"].InvoiceDate == dt.datetime(2022, 5, 1, 10, 0)
    assert got["2"].Quantity == -4 and got["2"].UnitPrice is None and got["2"].CustomerID is None
    assert got["7"].UnitPrice is None and got["7"].CustomerID is None


def test_cleaning_rules(spark):
    rows = [
        (" C10\t", " a1 ", -2, "2022-01-01 10:00", 1.5, 1),
        ("c11", "B", 3, "2022-01-01 10:00", 2.0, 1),
        ("12C", "B", -1, "2022-01-01 10:00", 2.0, 1),
        ("13", "B", 1, "2022-01-01 10:00", float("nan"), 1),
        ("14", "B", 1, "2022-01-01 10:00", -1.0, 1),
        ("15", "B", 1, "2022-01-01 10:00", 2.0, None),
    ]
    raw = raw_lines(spark, rows)
    clean = {r.InvoiceNo: r for r in clean_lines(raw).collect()}
    assert sorted(clean) == ["12C", "C10", "c11"]
    ret = clean["C10"]
    assert (ret.StockCode, ret.Is_Return, float(ret.TotalSpend), float(ret.Return_Amount), ret.Return_Quantity) == (
        "a1", 1, -3.0, 3.0, 2,
    )
    assert clean["c11"].Is_Return == 0
    odd = clean["12C"]
    assert (odd.Is_Return, float(odd.Gross_Spend), odd.Gross_Quantity) == (0, 2.0, 0)
    quality = {r.Reason: r.Lines for r in line_quality(raw).collect()}
    assert quality == {"missing_customer": 1, "price_not_positive": 2, "kept": 3}


def test_duplicates_compare_nulls_and_nan_as_equal(spark):
    rows = [("1", "A", 1, "2022-01-01 10:00", float("nan"), None)] * 3 + [("2", "A", 1, "2022-01-01 10:00", 1.0, 5)]
    raw = raw_lines(spark, rows)
    dups = duplicate_lines(raw.withColumn("loaded_at", raw["InvoiceDate"])).collect()
    assert len(dups) == 1 and dups[0].Copies == 3 and dups[0].Distinct_Loads == 1
