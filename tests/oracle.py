"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from tracelens import schemas


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in schemas.TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _flat(v):
    if hasattr(v, "asDict"):
        return tuple(_flat(x) for x in v)
    if isinstance(v, dict):
        return tuple(_flat(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_flat(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}")
    if isinstance(v, (int, bool)):
        return (1, f"{float(v):.6f}")
    return (2, str(v))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows) -> list[tuple]:
    flat = [tuple(_flat(v) for v in r) for r in rows]
    return sorted(flat, key=_key)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]
