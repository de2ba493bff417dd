"""Compare job results with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("envelopes", "replays", "raw_files", "metric_history", "job_specs")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(rows, places: int = 6):
    """Rows as sortable tuples: doubles rounded, NaN and maps made comparable, times without zone."""
    def fix(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, places) + 0.0
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)
