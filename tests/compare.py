"""Comparison of a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

REL = 1e-9
ABS = 1e-9


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = _norm(row[i])
        out.append((v is None, "" if v is None else str(v) if not isinstance(v, (int, float)) else v))
    return out


def compare(spark_df, con, sql: str, keys: list[str]) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    exp_cols = rel.columns
    missing = [c for c in cols if c not in exp_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    exp = [tuple(r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    got.sort(key=lambda r: _sort_key(r, idx))
    exp.sort(key=lambda r: _sort_key(r, idx))
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            if not same(x, y):
                problems.append(f"{[g[i] for i in idx]} {c}: {x!r} != {y!r}")
                break
        if len(problems) > 10:
            break
    return problems
