"""Comparison helpers shared by the tests: DuckDB views and tolerant row equality."""

from __future__ import annotations

import math

import duckdb


def duck_over(tables_dir: str, *names: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each named table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple(
        (v is None, round(v, 6) if isinstance(v, float) else ("" if v is None else repr(v)))
        for v in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel: float = 1e-9, ordered: bool = False):
    """Rows equal as multisets (or in order); floats equal within ``rel``."""
    got = [tuple(_norm(v) for v in row) for row in actual_rows]
    want = [tuple(_norm(v) for v in row) for row in expected_rows]
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"{g} != {w}"
