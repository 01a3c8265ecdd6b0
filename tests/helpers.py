"""Comparison helpers shared by the tests."""

import math

import duckdb

TABLES = ("ratio_reports", "ratio_resubmissions", "risk_scores", "scoring_requests", "ratio_definitions")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    """Order-insensitive equality with a relative tolerance on floats."""
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(s) == len(d), f"{len(s)} rows vs {len(d)} expected"
    for a, b in zip(s, d):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
