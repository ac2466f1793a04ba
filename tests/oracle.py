"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

TABLES = ("meter_training", "meter_scoring", "run_configs", "predictions", "result_docs")


def duckdb_rows(sql: str, tables_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.floating):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the two results agree as multisets)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(sql, tables_dir)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} duckdb {d_cols}")
        return problems
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark {len(s_rows)} duckdb {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not _close(a, b):
            problems.append(f"spark {a}\n    duckdb {b}")
            if len(problems) >= max_report:
                break
    return problems
