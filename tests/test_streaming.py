"""Stream jobs on small release files written by the tests.

The provider rows are made up for the tests. Files are published into a watched folder
one at a time, the way release files arrive.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from provmaster.schemas import FACILITY_HEADERS, REGISTRY_COLUMNS
from provmaster.streaming import facilities as fstream
from provmaster.streaming import registry as gstream

SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])


def _row(npi, org, updated, release):
    values = {"npi": npi, "entity_type": "2", "org_name": org, "last_update": updated,
              "source_file": release}
    return tuple(values.get(c) for c in REGISTRY_COLUMNS)


def _publish(spark, rows, schema, watched, index):
    """Write rows as one Parquet file, then move it into the watched folder whole."""
    stage = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(watched))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{stage}/f")
    os.makedirs(watched, exist_ok=True)
    part = [n for n in os.listdir(f"{stage}/f") if n.endswith(".parquet")][0]
    target = f"{watched}/{index:04d}.parquet"
    os.rename(f"{stage}/f/{part}", target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def test_current_rows_keep_latest_and_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    watched, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"
    _publish(spark, [_row("1", "first", "06/01/2026", "a_full"),
                     _row("2", "two", "06/01/2026", "a_full")], SCHEMA, watched, 0)
    gstream.start_current_rows(spark, watched, table, ckpt).awaitTermination()
    # a newer row, a late row with an older date, and a repeat of a kept row
    _publish(spark, [_row("1", "newer", "06/08/2026", "b_week"),
                     _row("2", "late", "05/01/2026", "b_week"),
                     _row("2", "two", "06/01/2026", "a_full")], SCHEMA, watched, 1)
    gstream.start_current_rows(spark, watched, table, ckpt).awaitTermination()
    gstream.start_current_rows(spark, watched, table, ckpt).awaitTermination()
    got = {r.npi: r.org_name for r in gstream.current_rows(spark, table).collect()}
    assert got == {"1": "newer", "2": "two"}


def test_a_release_in_many_files_is_one_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    watched, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"
    for i in range(4):
        _publish(spark, [_row(str(i), "one", "06/01/2026", "a_full")], SCHEMA, watched, i)
    gstream.start_current_rows(spark, watched, table, ckpt).awaitTermination()
    assert len([n for n in os.listdir(f"{table}/manifests") if n.endswith(".json")]) == 1
    assert gstream.current_rows(spark, table).count() == 4


def test_arrival_counts_count_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    watched, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _publish(spark, [_row("1", "a", "06/01/2026", "a_full"),
                     _row("1", "a", "06/01/2026", "a_full"),
                     _row("2", "b", "06/01/2026", "a_full")], SCHEMA, watched, 0)
    gstream.start_arrival_counts(spark, watched, out, ckpt).awaitTermination()
    _publish(spark, [_row("2", "b", "06/08/2026", "b_week"),
                     _row("3", "c", "06/08/2026", "b_week")], SCHEMA, watched, 1)
    for _ in range(2):
        gstream.start_arrival_counts(spark, watched, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in gstream.arrival_counts(spark, out).collect())
    assert got == [("a_full", 3, 2, 2), ("b_week", 2, 2, 1)]


def test_facility_link_follows_smaller_name(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    watched, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"
    dims = spark.createDataFrame(
        [("10", "2", "Mercy Clinic", "11111"), ("20", "2", "Valley Center", "11111")],
        "npi string, entity_type string, org_name string, zip5 string")
    raw = T.StructType([T.StructField(h, T.StringType(), True) for h in FACILITY_HEADERS.values()])
    _publish(spark, [("C1", "VALLEY CENTRE", None, None, None, "11111", "01")], raw, watched, 0)
    fstream.start_linking(spark, watched, dims, table, ckpt).awaitTermination()
    first = [(r.ccn, r.npi) for r in fstream.links(spark, table).collect()]
    # a later row of the same facility id with a smaller name replaces the facility
    _publish(spark, [("C1", "MERCY CLINICAL", None, None, None, "11111", "01")], raw, watched, 1)
    fstream.start_linking(spark, watched, dims, table, ckpt).awaitTermination()
    second = [(r.ccn, r.npi) for r in fstream.links(spark, table).collect()]
    assert first == [("C1", "20")] and second == [("C1", "10")]
