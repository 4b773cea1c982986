"""Comparison of Spark results with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "price_observations", "food_taxonomy", "income_by_zip", "study_zones",
    "zone_centroids", "boundary_meta_lines", "boundary_coord_lines", "zone_values",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    """Python value of a Spark or DuckDB cell, nested values as tuples."""
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple") and not isinstance(v, float):  # Decimal
        return float(v)
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else f"{v:.9g}")
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalized(rows) -> list:
    plain = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(plain, key=lambda r: tuple(_key(v) for v in r))


def assert_rows_close(got_rows, exp_rows) -> None:
    got, exp = normalized(got_rows), normalized(exp_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    mism = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not mism, mism[:5]


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_rows_close(df.collect(), expected)
