"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["landed_incidents", "api_pages", "load_ledger", "model_run_events",
          "crime_type_history", "dimension_versions"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def assert_same_rows(df, data_dir: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    cols = columns or df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
    names, rows = duck_rows(data_dir, sql)
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
