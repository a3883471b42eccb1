"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "invoice_lines_text", "model_scores"]


def duck_rows(sql: str, folder: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((1, v.isoformat()))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((1, f"{float(v):.12e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, sql: str, folder: str, columns=None, rel=1e-9, abs_tol=1e-9, tables=TABLES):
    """Spark rows equal the SQL rows as multisets, doubles within tolerance."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    duck_cols, duck = duck_rows(sql, folder, tables)
    idx = [duck_cols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in duck]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r}\n spark {g}\n sql   {w}"
