"""Shared Spark session and input helpers for the test suite."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from rebuy.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rebuy-tests-")
    session = build_session(
        master="local[8]",
        app_name="rebuy-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="rebuy-run-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


RAW_DDL = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID bigint, Country string"
)


def raw_lines(spark, rows):
    """Raw invoice lines from (invoice, stock, qty, time, price, customer) tuples."""
    data = [(inv, stock, "item", qty, ts(when), price, cust, "UK") for inv, stock, qty, when, price, cust in rows]
    return spark.createDataFrame(data, RAW_DDL)


# Edge cases around window bounds, stripping, returns and defaults; the single
# cutoff of these lines is 2011-03-31.
EDGE_ROWS = [
    ("100", "A", 2, "2010-12-01 00:00", 5.0, 1),
    ("100", "B", 1, "2010-12-01 00:05", 10.0, 1),
    (" 101 ", "A ", 4, "2011-01-29 12:00", 5.0, 1),
    ("102", "C", 1, "2011-03-31 00:00", 20.0, 1),
    ("C103", "A", -1, "2011-02-01 09:00", 5.0, 1),
    ("104", "A", 1, "2011-06-29 00:00", 5.0, 1),
    ("C200", "A", -3, "2011-03-01 10:00", 5.0, 2),
    ("2C1", "A", 1, "2011-04-10 10:00", 5.0, 2),
    ("300", "A", 3, "2010-12-30 00:00", 2.0, 3),
    ("301", "B", -2, "2011-03-10 10:00", 4.0, 3),
    ("302", "A", 1, "2011-03-31 09:00", 2.0, 3),
    ("400", "A", 1, "2011-03-15 10:00", 7.0, 4),
    ("400", "A", 1, "2011-03-15 10:00", 7.0, 4),
    ("401", "A", 1, "2011-06-29 00:01", 7.0, 4),
    ("500", "A", 1, "2011-04-05 10:00", 1.0, 5),
    ("600", "A", 1, "2011-03-01 10:00", 1.0, None),
    ("601", "A", 1, "2011-03-01 10:00", 0.0, 6),
]
