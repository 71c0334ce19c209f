"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = ("confirmed_wide", "deaths_wide", "covariates", "case_feed")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6)))
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def reference_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def compare(df: DataFrame, con, sql: str, ordered: bool = False) -> None:
    """Assert the DataFrame and the query return the same rows (floats within 1e-6)."""
    columns = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = reference_rows(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n got {g}\nwant {w}"
