"""Expected rows by DuckDB, and the comparison of row sets."""

from __future__ import annotations

import duckdb

TABLES = ("collision_events", "event_lines", "model_scores")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value, places: int = 6):
    """Comparable form of a value: floats rounded, NaN as a marker, lists as tuples."""
    if isinstance(value, float):
        return "nan" if value != value else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    return value


def rows_of(records, places: int = 4) -> list:
    """Rows as comparable tuples, ordered by their values rounded to ``places``."""
    return sorted((tuple(normalise(v, 12) for v in r) for r in records), key=lambda t: repr(tuple(normalise(v, places) for v in t)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> bool:
    """Whether two row sets agree, floats within a relative 1e-9."""
    a, b = rows_of(got), rows_of(expected)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
