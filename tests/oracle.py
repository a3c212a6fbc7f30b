"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 9) -> list:
    return sorted((_norm(tuple(r), digits) for r in rows), key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> int:
    got = normalise(spark_df.collect(), digits)
    want = normalise(duckdb_rows(data_dir, sql), digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
