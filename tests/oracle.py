"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ticket_sales", "retailers", "zip_population", "draws", "ticket_purchases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row, idx):
    return tuple((0, "") if row[i] is None else (1, repr(row[i]) if isinstance(row[i], tuple)
                                                  else (f"{row[i]:.6e}" if isinstance(row[i], float) else str(row[i])))
                 for i in idx)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, key=None, rel=1e-6):
    """Assert equal column names and equal rows (as multisets, floats within ``rel``)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n duck  {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duck {len(drows)}"
    if key:
        idx = [scols.index(k) for k in key]
    else:
        idx = list(range(len(scols)))
    srows.sort(key=lambda r: _sort_key(r, idx))
    drows.sort(key=lambda r: _sort_key(r, idx))
    bad = [(s, d) for s, d in zip(srows, drows) if not all(_close(a, b, rel) for a, b in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, e.g.\n spark {bad[0][0]}\n duck  {bad[0][1]}"
