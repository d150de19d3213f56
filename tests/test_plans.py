"""Plans of the build: what is computed once, and what isn't read."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from provmaster.operators.clustering import along_curve
from provmaster.operators.rollups import taxonomy_rollup
from provmaster.plans import build, master
from provmaster.schemas import REGISTRY_COLUMNS
from provmaster.session import checkpointed


def test_the_registry_is_ranked_once(spark, sf0001):
    for job in (master.provider_master, master.coverage_report):
        result = job(spark, sf0001)
        # dim_npi is read back as a table; no ranking of registry rows by update date is left.
        assert "_updated" not in result._jdf.queryExecution().optimizedPlan().toString()
        assert any("/dim_npi/" in file for file in result.inputFiles())


def test_clustered_rows_let_filters_skip_row_groups(spark, tmp_path):
    # made-up codes
    rng = random.Random(2)
    rows = [(rng.choice(["CA", "IL", "NY", "TX", None]), rng.choice("12"), f"{rng.randrange(40):02}", i)
            for i in range(8000)]
    table = spark.createDataFrame(rows, "state string, type string, code string, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "32")
        along_curve(table, ["state", "type", "code"]).write.parquet(f"{tmp_path}/t")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/t").collect())) == sorted(map(str, table.collect()))
    groups = [pq.ParquetFile(file).metadata.row_group(0) for file in (tmp_path / "t").glob("*.parquet")]
    groups = [g for g in groups if g.num_rows]

    def read(column, value):
        spans = [g.column(column).statistics for g in groups]
        return sum(s.has_min_max and s.min <= value <= s.max for s in spans) / len(groups)

    assert len(groups) > 20
    assert read(0, "IL") < 0.5 and read(1, "2") < 0.7 and read(2, "07") < 0.5


def test_registry_columns_are_computed_by_code_short_enough_for_java_to_compile(spark):
    row = checkpointed(spark.createDataFrame([tuple(None for _ in REGISTRY_COLUMNS)],
                                             ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        plan = build.dim_npi(row)._jdf.queryExecution().executedPlan()
        stages = debug.codegenStringSeq(plan)
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < 8000


def test_repeated_specialties_are_counted_before_they_are_shuffled(spark):
    slots = spark.range(3000).selectExpr("'1' npi", "if(id % 3 = 0, 'B', 'A') taxonomy_code", "id % 3 = 1 is_primary",
                                         "if(id % 3 = 0, 2, 1) slot")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rollup = taxonomy_rollup(slots)
        shuffled = rollup._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "partial_count" in shuffled and "collect_" not in shuffled
    assert [tuple(r) for r in rollup.collect()] == [("1", "; ".join(["A"] * 1000 + ["A*"] * 1000 + ["B"] * 1000), 2)]
