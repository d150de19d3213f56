"""Comparing a Spark job's rows with a DuckDB statement over the same source tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ("npi_registry", "enrollments", "reassignments", "facilities")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    if ordered:
        assert [tuple(map(_norm, r)) for r in got] == [tuple(map(_norm, r)) for r in expected]
        return
    g, e = as_multiset(got), as_multiset(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
