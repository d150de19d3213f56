"""Report jobs on a small folder of tables, with every expected row written by hand.

All provider and facility rows below are made up for the tests.
"""

from __future__ import annotations

import pytest

from provmaster.plans import linking, registry
from provmaster.schemas import FACILITY_HEADERS

from test_worked_example import org, person, registry_df, strings_df


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("reports"))
    registry_df(spark, [
        org("1700000001", "Riverside Regional Hospital", "606010000", "282N00000X"),
        org("1700000002", "Riverside Regional Hospital Rehab Unit", "606010000", "283X00000X",
            is_subpart="Y", parent_lbn="RIVERSIDE REGIONAL HOSPITAL"),
        org("1700000003", "Lakeside", "606020000", "207RC0000X", is_subpart="Y", parent_lbn="Nobody"),
        org("1700000004", "Abcdefghij", "530010000", "207RC0000X", state="WI"),
        person("1700000005", "Anna", "Stone", "606020000", [("207RC0000X", "Y")]),
    ]).write.parquet(f"{path}/npi_registry.parquet")
    strings_df(spark, list(FACILITY_HEADERS.values()), [
        ("140001", "RIVERSIDE REGIONAL HOSPITAL", "1 A ST", "CHICAGO", "IL", "60601", "01"),
        ("140002", "ZZZZ", "2 A ST", "CHICAGO", "IL", "60601", "01"),
        ("140003", "ORPHAN", "3 A ST", "SPRINGFIELD", "IL", "62700", "01"),
        ("520001", "ABCDEFGHIX", "4 A ST", "SHEBOYGAN", "WI", "53001", "01"),
    ]).write.parquet(f"{path}/facilities.parquet")
    return path


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_zip_block_sizes(spark, folder):
    assert rows(linking.zip_block_sizes(spark, folder)) == {
        ("60601", 2, 2, 4), ("60602", 1, 0, 0), ("53001", 1, 1, 1), ("62700", 0, 1, 0)}


def test_unlinked_facilities(spark, folder):
    assert rows(linking.unlinked_facilities(spark, folder)) == {
        ("140002", "ZZZZ", "60601", 2, 0.0), ("140003", "ORPHAN", "62700", 0, None)}


def test_link_threshold_sweep(spark, folder):
    """One facility matches by its whole name, another by nine letters of ten: a score of 90."""
    found = [tuple(r) for r in linking.link_threshold_sweep(spark, folder).collect()]
    assert found == [(t, 2 if t <= 90 else 1) for t in range(80, 101)]


def test_state_type_counts(spark, folder):
    organization, individual = "Organization (Type 2)", "Individual (Type 1)"
    assert rows(registry.state_type_counts(spark, folder)) == {
        ("IL", organization, "detail", 3), ("IL", individual, "detail", 1), ("IL", None, "state", 4),
        ("WI", organization, "detail", 1), ("WI", None, "state", 1), (None, None, "total", 5)}


def test_subpart_parent_resolution(spark, folder):
    assert rows(registry.subpart_parent_resolution(spark, folder)) == {
        ("1700000002", "RIVERSIDE REGIONAL HOSPITAL", 1, "1700000001"),
        ("1700000003", "Nobody", 0, None)}
