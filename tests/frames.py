"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

INPUT_TABLES = ("ad_export", "shop_export", "budget_requests", "alert_requests", "slicer_states")


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" and len(str(v)) <= 19 else str(v)
    if isinstance(v, (bool,)):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def compare(spark_rows: list[tuple], expected_rows: list[tuple], columns) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    problems = []
    if len(spark_rows) != len(expected_rows):
        problems.append(f"row count {len(spark_rows)} != expected {len(expected_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(expected_rows, key=_sort_key)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(columns, ra, rb) if not close(x, y)]
        if bad:
            problems.append(f"row differs in {bad}: got {ra} expected {rb}")
            if len(problems) > 5:
                break
    return problems
