"""Bucketed tables: touched buckets only, repeated versions, and clean-up of own folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from provmaster.sources.bucketed import BucketedTable, replace_keys

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def _read(table, **version):
    return {r.k: r.v for r in table.read(**version).collect()}


def test_upserts_touch_only_their_buckets(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="bucketed-"), SCHEMA, ["k"], buckets=16)
    assert _read(table) == {}
    merge = replace_keys(["k"])
    rows = lambda pairs: spark.createDataFrame(pairs, SCHEMA)
    table.upsert(rows([(i, "a") for i in range(100)]), 0, merge)
    first = table.folders()
    table.upsert(rows([(7, "b"), (500, "b")]), 1, merge)
    second = table.folders()
    assert sum(second[b] != first.get(b) for b in second) <= 2
    assert _read(table) == {i: "a" for i in range(100)} | {7: "b", 500: "b"}
    assert _read(table, before=1) == {i: "a" for i in range(100)}
    # A repeated version starts from the one before it.
    again = BucketedTable(spark, table.root, SCHEMA, ["k"], buckets=16)
    again.upsert(rows([(7, "c")]), 1, merge)
    assert _read(again) == {i: "a" for i in range(100)} | {7: "c"}


def test_emptied_buckets_and_unused_folders_go(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="bucketed-"), SCHEMA, ["k"], buckets=2)
    merge = lambda old, new: replace_keys(["k"])(old, new).where("v is not null")
    for version, value in enumerate(["a", "b", "c", None]):
        table.upsert(spark.createDataFrame([(1, value)], SCHEMA), version, merge)
    assert _read(table) == {} and _read(table, before=3) == {1: "c"}
    kept = [d for d, names, _ in os.walk(f"{table.root}/data") if "_bucket=" in os.path.basename(d)]
    assert len(kept) == 1
