"""Laws of the incremental and streaming jobs on small built inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rebuy.operators.cleaning import clean_lines
from rebuy.operators.calendar import collect_cutoffs, cutoff_calendar
from rebuy.operators.snapshots import snapshot_facts
from rebuy.plans import incremental
from rebuy.plans.jobs import PANEL_DDL
from rebuy.schema import LANDED_SCHEMA, PANEL_COLUMNS
from rebuy.streaming import activity
from tests.oracle import _norm

T0 = dt.datetime(2022, 1, 3, 9, 0)


def _landed_rows(n_customers=6, days=400):
    """Invoice lines made up for the test: a year of sales with repeats, returns, a guest and odd prices."""
    rows = []
    for d in range(0, days, 3):
        for c in range(n_customers):
            if (d + c) % 4 == 0:
                continue
            when = T0 + dt.timedelta(days=d, hours=c)
            inv = f"{'C' if (d + c) % 17 == 0 else ''}{1000 + d * 10 + c}"
            qty = -2 if inv.startswith("C") else 1 + (d + c) % 5
            price = [2.5, 0.0, 3.75, float("nan"), 1.2][(d * 7 + c) % 5]
            cust = None if c == 5 else 100 + c
            load = when + dt.timedelta(hours=2 + (d % 3) * 24 * 9)
            rows.append((inv, f" S{c % 3} ", "item", qty, when, price, cust, "UK", load))
            if d % 30 == 0:
                rows.append((inv, f" S{c % 3} ", "item", qty, when, price, cust, "UK", load))
    return rows


def _raw(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_append_splits_add_up_and_reruns_append_nothing(spark, scratch_dir):
    raw = _raw(spark, _landed_rows())
    loads = sorted({r[8] for r in _landed_rows()})
    marks = [loads[len(loads) // 4], loads[len(loads) // 2], loads[-1]]
    target = os.path.join(scratch_dir, "clean")
    got = 0
    for m in marks:
        got += incremental.append_new_lines(spark, raw, target, up_to=m).count()
        # A rerun with the same mark after a stop appends nothing.
        assert incremental.append_new_lines(spark, raw, target, up_to=m).count() == 0
    assert incremental.high_water_mark(spark, target) == marks[-1]
    want = clean_lines(raw)
    assert got == want.count()
    assert _multiset(incremental.read_clean_table(spark, target)) == _multiset(want)


def test_panel_refresh_equals_full_rebuild(spark, scratch_dir):
    raw = _raw(spark, _landed_rows())
    clean = clean_lines(raw)
    after, until = incremental.default_bounds(raw, days=40)
    panel_dir = os.path.join(scratch_dir, "panel")
    incremental.start_panel(spark, clean, panel_dir, after)
    refreshed = incremental.refresh_panel(spark, clean, panel_dir, after, until).select(*PANEL_COLUMNS)
    full = snapshot_facts(clean, collect_cutoffs(cutoff_calendar(clean))).select(*PANEL_COLUMNS)
    assert _multiset(refreshed) == _multiset(full)
    again = incremental.refresh_panel(spark, clean, panel_dir, after, until).select(*PANEL_COLUMNS)
    assert _multiset(again) == _multiset(full)
    assert PANEL_DDL


def test_stream_restart_gives_batch_rows(spark, scratch_dir):
    rows = _landed_rows()
    landing = os.path.join(scratch_dir, "landing")
    chunks = [rows[i::4] for i in range(4)]
    for i, chunk in enumerate(chunks[:2]):
        _raw(spark, chunk).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    activity.run_until_caught_up([activity.start_clean_ingest(spark, landing + "/*", out, ck, max_files_per_trigger=1)])
    for i, chunk in enumerate(chunks[2:], start=2):
        _raw(spark, chunk).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    # Restart from the same checkpoint: only the new files are read.
    activity.run_until_caught_up([activity.start_clean_ingest(spark, landing + "/*", out, ck, max_files_per_trigger=1)])
    assert _multiset(spark.read.parquet(out)) == _multiset(clean_lines(_raw(spark, rows)))


def test_streaming_activity_equals_batch_totals(spark, scratch_dir):
    rows = _landed_rows()
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    for i in range(3):
        _raw(spark, rows[i::3]).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        activity.run_until_caught_up(activity.start_customer_activity(spark, landing + "/*", state))
    got = activity.customer_activity(spark, state)
    want = activity.customer_activity_batch(clean_lines(_raw(spark, rows)))
    assert _multiset(got) == _multiset(want.select(*got.columns))
    assert got.where(F.col("Purchase_Invoices") > 0).count() > 0
