"""Absent sources, raw files and unusual ids, on rows made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from provmaster.functions.codes import is_ten_digits
from provmaster.operators.graph import connected_components
from provmaster.operators.rollups import outbound_rollup
from provmaster.plans import master, registry


def test_master_from_a_folder_without_reassignments(spark, sf0001, tmp_path):
    for name in ("npi_registry", "enrollments", "facilities"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    rows = master.master_without_reassignments(spark, str(tmp_path))
    assert rows.where("reassignment_out_count = 0 and receives_reassignment_from_npis = ''").count() \
        == rows.count() > 0


def test_ten_digits_exclude_a_line_break(spark):
    ids = spark.createDataFrame([("1234567893", True), ("1234567893\n", False), (None, False)],
                                "npi string, ok boolean")
    assert ids.where(is_ten_digits("npi") != F.col("ok")).count() == 0


def test_name_beside_a_blank_billing_id_is_kept(spark):
    rel = spark.createDataFrame([("1", "", "Lake Clinic"), ("1", "9", "Hill Clinic")],
                                "ind_npi string, bill_npi string, bill_org_name string")
    row = outbound_rollup(rel, skip_blank_npis=True).first()
    assert (row.billing_npis, row.out_count) == ("9", 1)
    assert "Lake Clinic" in row.billing_orgs and "Hill Clinic" in row.billing_orgs


def test_components_of_a_long_shuffled_path(spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert {(r.component, r.size) for r in found} == {(0, 400)} and len(found) == 400


def test_replacement_chains(spark, tmp_path):
    rows = [("1", " 2 "), ("2", "3"), ("3", ""), ("4", "4"), ("5", "77"), ("6", None)]
    spark.createDataFrame(rows, "npi string, replacement_npi string").write.parquet(
        f"{tmp_path}/npi_registry.parquet")
    found = {tuple(r) for r in registry.replacement_npi_crosswalk(spark, str(tmp_path)).collect()}
    assert found == {("1", "3", 2, True), ("2", "3", 1, True), ("4", None, None, None),
                     ("5", "77", 1, False)}
