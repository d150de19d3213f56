"""The seven tables on a six-provider example, and the edge cases of each rule.

All provider, enrollment and facility rows below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from provmaster.functions.codes import npi_check_digit_ok, primary_taxonomy, tin_status
from provmaster.functions.text import full_name, normalize_name, postal_prefix
from provmaster.operators import dedup, linkage
from provmaster.plans import build as b
from provmaster.schemas import (
    DIM_NPI_SCHEMA, ENROLLMENT_HEADERS, FACILITY_HEADERS, REASSIGNMENT_HEADERS, REGISTRY_COLUMNS,
)
from provmaster.sources import tables as src
from pyspark.sql import types as T


def registry_df(spark, rows: list[dict]):
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])
    return spark.createDataFrame([tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in rows], schema)


def strings_df(spark, columns: list[str], rows: list[tuple]):
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.createDataFrame(rows, schema)


def org(npi, name, zip_, code, **extra):
    base = {"npi": npi, "entity_type": "2", "ein": "<UNAVAIL>", "org_name": name,
            "addr1": "100 River Rd", "city": "Chicago", "state": "IL", "zip": zip_,
            "code_1": code, "switch_1": "Y", "last_update": "06/01/2026",
            "source_file": "full.csv"}
    base.update(extra)
    return base


def person(npi, first, last, zip_, slots, **extra):
    base = {"npi": npi, "entity_type": "1", "ein": "<UNAVAIL>", "first_name": first,
            "last_name": last, "addr1": "55 Lake St", "city": "Chicago", "state": "IL",
            "zip": zip_, "is_sole_prop": "N", "last_update": "06/01/2026",
            "source_file": "full.csv"}
    for i, (code, sw) in enumerate(slots, start=1):
        base[f"code_{i}"], base[f"switch_{i}"] = code, sw
    base.update(extra)
    return base


@pytest.fixture(scope="module")
def example(spark):
    registry = registry_df(spark, [
        org("1700000001", "Riverside Regional Hospital", "606010000", "282N00000X", is_subpart="N"),
        org("1700000002", "Riverside Regional Hospital Rehab Unit", "606010000", "283X00000X",
            is_subpart="Y", parent_lbn="Riverside Regional Hospital"),
        org("1700000010", "Lakeside Cardiology Group LLC", "606020000", "207RC0000X"),
        person("1700000020", "Anna", "Stone", "606020000", [("207RC0000X", "Y"), ("207RI0011X", "N")]),
        person("1700000021", "Ben", "Ng", "606020000", [("207RC0000X", "Y")]),
        person("1700000030", "Carol", "Diaz", "616020000", [("207Q00000X", "Y")],
               is_sole_prop="Y", city="Peoria"),
    ])
    enroll = strings_df(spark, list(ENROLLMENT_HEADERS.values()), [
        ("1700000010", None, "O20000000000010", None, "IL", "Lakeside Cardiology Group LLC", None, None),
        ("1700000020", None, "I20000000000020", None, "IL", None, "Anna", "Stone"),
        ("1700000021", None, "I20000000000021", None, "IL", None, "Ben", "Ng"),
        ("1700000030", None, "I20000000000030", None, "IL", None, "Carol", "Diaz"),
    ])
    reasgn = strings_df(spark, list(REASSIGNMENT_HEADERS.values()), [
        ("I20000000000020", "O20000000000010"), ("I20000000000021", "O20000000000010")])
    fac = strings_df(spark, list(FACILITY_HEADERS.values()), [
        ("140123", "RIVERSIDE REGIONAL HOSPITAL INC", "100 RIVER RD", "CHICAGO", "IL", "60601", "01"),
        ("14T123", "RIVERSIDE REGIONAL HOSP REHABILITATION UNIT", "100 RIVER RD", "CHICAGO", "IL",
         "60601", "06"),
        ("140999", "ORPHAN COUNTY MEDICAL CENTER", "1 NOWHERE LN", "SPRINGFIELD", "IL", "62700", "01"),
    ])
    return b.build_tables(
        registry,
        src.canonical(enroll, ENROLLMENT_HEADERS, ("enrollment_id",)),
        src.canonical(reasgn, REASSIGNMENT_HEADERS),
        src.canonical(fac, FACILITY_HEADERS, ("ccn",)),
    )


def test_dim_npi(example):
    rows = {r.npi: r for r in example["dim_npi"].collect()}
    assert len(rows) == 6
    assert {r.zip5 for r in rows.values()} == {"60601", "60602", "61602"}
    assert all(r.tin_status == "suppressed_unavail" for r in rows.values())
    assert rows["1700000020"].primary_taxonomy == "207RC0000X"
    assert rows["1700000020"].individual_name == "Anna Stone"
    assert rows["1700000001"].individual_name == ""
    assert rows["1700000001"].type_label == "Organization (Type 2)"


def test_bridge_taxonomy(example):
    rows = sorted(tuple(r) for r in example["bridge_npi_taxonomy"].collect())
    assert len(rows) == 7
    assert ("1700000020", "207RI0011X", False, 2) in rows
    assert all(r[2] for r in rows if r[3] == 1)


def test_rel_reassignment(example):
    rows = example["rel_reassignment"].collect()
    assert sorted((r.ind_npi, r.bill_npi, r.ind_name) for r in rows) == [
        ("1700000020", "1700000010", "Anna Stone"), ("1700000021", "1700000010", "Ben Ng")]


def test_bridge_ccn(example):
    rows = [tuple(r) for r in example["bridge_ccn_npi"].collect()]
    assert rows == [("140123", "RIVERSIDE REGIONAL HOSPITAL INC", "1700000001", 100.0,
                     "name+zip5_fuzzy")]


def test_coverage_report(example):
    values = [r.value for r in example["coverage_report"].collect()]
    assert values[:10] == ["6", "3", "3", "0", "6", "7", "2", "3", "1", "2"]
    assert [r.metric for r in example["coverage_report"].collect()][10:] == [
        "GAP_tin_per_npi", "GAP_claim_level_rendering_attending"]


def test_provider_master(example):
    rows = {r.npi: r for r in example["provider_master"].collect()}
    assert len(rows) == 6
    assert rows["1700000001"].linked_ccns == "140123"
    assert rows["1700000001"].ccn_match_scores == "100.0"
    assert rows["1700000010"].receives_reassignment_from_npis == "1700000020; 1700000021"
    assert rows["1700000010"].reassignment_in_count == 2
    assert rows["1700000020"].all_taxonomies == "207RC0000X*; 207RI0011X"
    assert rows["1700000020"].taxonomy_count == 2
    assert rows["1700000020"].reassigns_to_billing_orgs == "Lakeside Cardiology Group LLC"
    assert rows["1700000030"].reassignment_out_count == 0
    assert rows["1700000030"].linked_ccns == ""


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_postal_prefix(spark):
    got = _one_col(spark, ["60601-1234", " 02134", "1-2-3456", "2134", None],
                   postal_prefix("v"))
    assert got == ["60601", "02134", "12345", "2134", ""]


def test_tin_status(spark):
    got = _one_col(spark, ["n/a", None, "123456789", " na ", "<UNAVAIL>"], tin_status("v"))
    assert got == ["suppressed_unavail", "suppressed_unavail", "present_unexpected",
                   "suppressed_unavail", "suppressed_unavail"]


def test_name_normalize(spark):
    got = _one_col(spark, ["St. Mary's Hospital, Inc.", "Acme L.L.C.", "The Group, LLC",
                           "New New Hope", "Clínica", None], normalize_name("v"))
    assert got == ["ST MARY S HOSPITAL", "ACME L L C", "", "NEW NEW HOPE", "CL NICA", ""]


def test_full_name(spark):
    df = spark.createDataFrame([("Ann ", None), (None, None), ("A", "B  C")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann", "", "A B  C"]


def test_primary_pick(spark):
    rows = [("A", "N", "B", "Y"), ("A", "N", "B", "N"), (None, "N", "B", "N"),
            (None, "Y", "B", "Y"), ("A", "Y", "B", "Y"), ("A", "y", "B", None)]
    df = spark.createDataFrame(rows, "code_1 string, switch_1 string, code_2 string, switch_2 string")
    got = [r[0] for r in df.select(primary_taxonomy(df.columns, 15)).collect()]
    assert got == ["B", "A", None, "B", "A", "A"]


def test_npi_check_digit(spark):
    got = _one_col(spark, ["1234567893", "1234567890"], npi_check_digit_ok("v"))
    assert got == [True, False]


def test_unpivot_keeps_slot_15_and_skips_blank_codes(spark):
    reg = registry_df(spark, [{"npi": "1", "code_1": "A", "switch_1": "Y", "code_15": "B",
                               "switch_2": "Y", "source_file": "f"}])
    rows = sorted(tuple(r) for r in b.bridge_npi_taxonomy(reg).collect())
    assert rows == [("1", "A", True, 1), ("1", "B", False, 15)]


def test_dim_ccn_prefers_smallest_name(spark):
    fac = spark.createDataFrame([("X", "B"), ("X", "A"), ("X", None), ("Y", None)],
                                "ccn string, name string")
    fac = fac.select("ccn", "name", *[F.lit(None).cast("string").alias(c)
                                       for c in ("addr", "city", "state", "zip", "category")])
    rows = sorted(tuple(r)[:2] for r in b.dim_ccn(fac).collect())
    assert rows == [("X", "A"), ("Y", None)]


def test_distinct_edges_unknown_individual(spark):
    enroll = spark.createDataFrame([("9", "O1", None, None, "Org")],
                                   "npi string, enrollment_id string, first_name string, "
                                   "last_name string, org_name string")
    edges = spark.createDataFrame([("I404", "O1"), ("I404", "O1")],
                                  "reasgn_enrollment_id string, rcv_enrollment_id string")
    rows = b.rel_reassignment(enroll, edges).collect()
    assert len(rows) == 1 and rows[0].ind_npi is None and rows[0].ind_name == ""


def test_best_match_ties_and_shared_winner(spark):
    dims = spark.createDataFrame(
        [("20", "2", "Mercy Clinic", "11111"), ("10", "2", "Mercy Clinic", "11111"),
         ("30", "1", "Mercy Clinic", "11111"), ("40", "2", "Mercy Clinic", "22222")],
        "npi string, entity_type string, org_name string, zip5 string")
    ccn = spark.createDataFrame([("C1", "MERCY CLINICAL", "11111"), ("C2", "MERCY CLINIC", "11111")],
                                "ccn string, name string, zip5 string")
    rows = sorted(tuple(r)[:4] for r in linkage.bridge_ccn_npi(ccn, dims).collect())
    assert rows == [("C1", "MERCY CLINICAL", "10", pytest.approx(92.3076923)),
                    ("C2", "MERCY CLINIC", "10", 100.0)]


def test_taxonomy_rollup_repeat(spark):
    bridge = spark.createDataFrame([("1", "A", True, 1), ("1", "A", False, 2)],
                                   "npi string, taxonomy_code string, is_primary boolean, slot int")
    from provmaster.operators.rollups import outbound_rollup, taxonomy_rollup
    assert [tuple(r) for r in taxonomy_rollup(bridge).collect()] == [("1", "A*; A", 1)]
    rel = spark.createDataFrame([("5", "1", "Zeta"), ("5", "2", "Alpha")],
                                "ind_npi string, bill_npi string, bill_org_name string")
    assert [tuple(r) for r in outbound_rollup(rel).collect()] == [("5", "1; 2", "Alpha; Zeta", 2)]


def test_latest_row_ignores_late_rows(spark):
    reg = registry_df(spark, [
        {"npi": "1", "org_name": "new", "last_update": "06/10/2026", "source_file": "a_full"},
        {"npi": "1", "org_name": "late", "last_update": "05/01/2026", "source_file": "b_week"},
        {"npi": "1", "org_name": "bad", "last_update": "not a date", "source_file": "c_week"},
    ])
    rows = dedup.latest_per_key(reg).collect()
    assert [r.org_name for r in rows] == ["new"]


def test_missing_columns_read_as_null_and_key_required(spark):
    df = spark.createDataFrame([("1", "A")], "NPI string, `Healthcare Provider Taxonomy Code_1` string")
    from provmaster.schemas import REGISTRY_HEADERS
    reg = src.canonical(df, REGISTRY_HEADERS, ("npi",), skip_missing_slots=True)
    assert "code_2" not in reg.columns and reg.first()["parent_lbn"] is None
    dims = b.dim_npi(reg)
    assert dims.schema == DIM_NPI_SCHEMA or [f.name for f in dims.schema] == DIM_NPI_SCHEMA.names
    with pytest.raises(ValueError):
        src.canonical(df.drop("NPI"), REGISTRY_HEADERS, ("npi",))
