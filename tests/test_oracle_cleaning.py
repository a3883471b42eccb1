import os

import pytest

from rebuy.operators import cleaning
from rebuy.operators.calendar import calendar_sql, collect_cutoffs, cutoff_calendar
from rebuy.operators.snapshots import snapshot_facts, snapshot_sql
from rebuy.schema import PANEL_COLUMNS
from rebuy.sources.invoices import read_invoice_lines, read_text_export, table_path
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_clean_transactions_matches_sql(spark, sf):
    clean = cleaning.clean_lines(read_invoice_lines(spark, table_path(sf, "invoice_lines")))
    assert_same(clean, cleaning.CLEAN_TRANSACTIONS_SQL, sf)


def test_line_quality_matches_sql(spark, sf):
    raw = read_invoice_lines(spark, table_path(sf, "invoice_lines"))
    assert_same(cleaning.line_quality(raw), cleaning.LINE_QUALITY_REPORT_SQL, sf)


def test_duplicate_lines_match_sql(spark, sf):
    raw = read_invoice_lines(spark, table_path(sf, "invoice_lines"))
    assert_same(cleaning.duplicate_lines(raw), cleaning.DUPLICATE_LINE_REPORT_SQL, sf)


def test_return_split_matches_sql(spark, sf):
    clean = cleaning.clean_lines(read_invoice_lines(spark, table_path(sf, "invoice_lines")))
    assert_same(cleaning.return_split_summary(clean), cleaning.RETURN_SPLIT_SUMMARY_SQL, sf)


def test_text_export_matches_sql(spark, sf):
    parsed = cleaning.parse_text_lines(read_text_export(spark, table_path(sf, "invoice_lines_text")))
    assert_same(cleaning.typed_text_lines(parsed), cleaning.INGEST_TEXT_EXPORT_SQL, sf)


def test_calendar_and_panel_match_sql(spark, sf):
    clean = cleaning.clean_lines(read_invoice_lines(spark, table_path(sf, "invoice_lines")))
    calendar = cutoff_calendar(clean)
    assert_same(calendar, calendar_sql(cleaning.CLEAN_TRANSACTIONS_SQL), sf)
    cutoffs = collect_cutoffs(calendar)
    facts = snapshot_facts(clean, cutoffs)
    cols = PANEL_COLUMNS + ["First_Purchase_Date", "Last_Purchase_Date"]
    sql = snapshot_sql(cleaning.CLEAN_TRANSACTIONS_SQL, calendar_sql(cleaning.CLEAN_TRANSACTIONS_SQL))
    assert_same(facts, sql, sf, columns=cols)
