"""Helpers to compare a job's result with reference rows, for tests."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["poi_kinds", "dwellings", "deeds", "amenities", "planned_amenities", "layer_files", "map_requests"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, (datetime.date, datetime.datetime)) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def compare_frames(
    got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-6
) -> list[str]:
    """Differences between two results, matched on ``key``; empty when equal."""
    problems: list[str] = []
    cols = list(want.columns)
    if sorted(got.columns) != sorted(cols):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(cols)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")

    def index(df):
        out = {}
        for rec in df[cols].itertuples(index=False, name=None):
            row = dict(zip(cols, (_norm(v) for v in rec)))
            out.setdefault(tuple(row[k] for k in key), []).append(row)
        return out

    g, w = index(got), index(want)
    missing = [k for k in w if k not in g]
    extra = [k for k in g if k not in w]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:3]}")
    bad = 0
    for k, rows in w.items():
        if k not in g:
            continue
        if len(g[k]) != len(rows):
            bad += 1
            continue
        for a, b in zip(g[k], rows):
            for c in cols:
                if not _close(a[c], b[c], rel, abs_):
                    bad += 1
                    if bad <= 3:
                        problems.append(f"key {k} column {c}: {a[c]!r} vs {b[c]!r}")
    if bad > 3:
        problems.append(f"{bad} differing rows in all")
    return problems
