"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from profitlane.session import build_session

TABLES = ("sales_export", "ads_export", "shipping_export", "product_sheet", "fx_sheet")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = build_session("local[4]", app_name="profitlane-tests", shuffle_partitions=8,
                      extra={"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df, cols=None):
    """Spark rows as a sorted list of tuples (NULLs sort first)."""
    cols = cols or df.columns
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=_sort_key)


def duck_rows(con, sql, cols):
    res = con.execute(sql).fetchdf()
    out = [tuple(None if _isnull(v) else _py(v) for v in row) for row in res[cols].itertuples(index=False)]
    return sorted(out, key=_sort_key)


def _isnull(v):
    import pandas as pd
    if v is None:
        return True
    if hasattr(v, "__len__") and not isinstance(v, str):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _py(v):
    import pandas as pd
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return v.tolist()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is not None, str(x)) for x in row)


def _norm(v):
    import datetime as dt
    from decimal import Decimal
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == 0 and v.microsecond == 0:
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= max(abs_tol, rel * max(abs(float(a)), abs(float(b))))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    import datetime as dt
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, con, sql, key):
    """Spark result equals the DuckDB result row for row (floats within 1e-9 relative)."""
    cols = spark_df.columns
    got = {tuple(_norm(r[k]) for k in key): tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()}
    res = con.execute(sql).fetchdf()
    want = {}
    for row in res[cols].itertuples(index=False):
        vals = dict(zip(cols, (None if _isnull(v) else _norm(_py(v)) for v in row)))
        want[tuple(vals[k] for k in key)] = tuple(vals[c] for c in cols)
    assert len(got) == spark_df.count(), "key is not unique in the Spark result"
    assert len(want) == len(res), "key is not unique in the SQL result"
    assert set(map(_keystr, got)) == set(map(_keystr, want))
    wants = {_keystr(k): v for k, v in want.items()}
    bad = [(k, g, wants[_keystr(k)]) for k, g in got.items() if not _close(g, wants[_keystr(k)])]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"


def _keystr(k):
    import datetime as dt
    return tuple(str(x.date() if isinstance(x, dt.datetime) and x.hour == 0 and x.minute == 0 else x)
                 for x in k)
