"""Release, quality and specialty reports on a small folder, with every expected row written by hand.

All provider rows below are made up for the tests.
"""

from __future__ import annotations

import pytest

from provmaster.plans import registry, relationships
from provmaster.schemas import REGISTRY_COLUMNS

ONE = {"npi": "1000000004", "entity_type": "2", "org_name": "One", "zip": "60601", "code_1": "X", "switch_1": "Y"}
TWO = {"npi": "2000000002", "entity_type": "1", "last_name": "Two", "zip": "606", "code_1": "X", "switch_1": "N"}
ROWS = [
    {**ONE, "last_update": "01/01/2024", "source_file": "full"},
    {**TWO, "last_update": "01/01/2024", "source_file": "full"},
    {"npi": "1234567893", "entity_type": "1", "zip": "60601-1234", "ein": "000000001", "code_1": "W", "switch_1": "Y",
     "code_2": "Z", "switch_2": "Y", "last_update": "01/01/2024", "source_file": "full"},
    {**ONE, "last_update": "02/01/2024", "source_file": "week"},
    {**TWO, "zip": "60602", "last_update": "02/01/2024", "source_file": "week"},
    {**TWO, "last_update": "01/15/2024", "source_file": "week"},
    {"npi": "1000000005", "entity_type": "2", "switch_1": "Y", "source_file": "week"},
    {"npi": "123", "entity_type": "3", "zip": "60601", "source_file": "week"},
    {"npi": "3000000000", "entity_type": "9", "zip": "60601", "source_file": "week"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("registry-reports"))
    spark.createDataFrame([tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in ROWS],
                          ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)).write.parquet(f"{path}/npi_registry.parquet")
    spark.createDataFrame([("2000000002", "I1"), ("1234567893", "I2"), ("9999999999", "I3"), ("3000000000", "I4"),
                           ("1000000004", "O1"), ("1000000005", "O2")],
                          "NPI string, ENRLMT_ID string").write.parquet(f"{path}/enrollments.parquet")
    spark.createDataFrame([("I1", "O1"), ("I1", "O1"), ("I2", "O1"), ("I3", "O1"), ("I4", "O2"), ("I9", "O1"), ("I1", None)],
                          "REASGN_BNFT_ENRLMT_ID string, RCV_BNFT_ENRLMT_ID string").write.parquet(f"{path}/reassignments.parquet")
    return path


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_release_changes(spark, folder):
    assert rows(registry.registry_release_changes(spark, folder)) == [
        ("1000000004", "unchanged", 1), ("1000000005", "new", 1), ("123", "new", 1),
        ("2000000002", "changed", 2), ("3000000000", "new", 1)]


def test_quality_report(spark, folder):
    assert dict(rows(registry.registry_quality_report(spark, folder))) == {
        "npi_format": 1, "npi_check_digit": 1, "entity_type_other": 2, "zip_unusable": 3, "no_primary": 3,
        "many_primary": 1, "switch_without_code": 1, "tin_present": 1, "name_missing": 2}


def test_quarantine(spark, folder):
    assert rows(registry.registry_quarantine(spark, folder)) == [
        ("1000000005", "week", "npi_check_digit"), ("123", "week", "npi_format"),
        ("3000000000", "week", "entity_type_other")]


def test_specialty_mix(spark, folder):
    assert rows(relationships.org_specialty_mix(spark, folder)) == [
        ("1000000004", 3, 2, "W"), ("1000000005", 1, 0, None)]
