"""Provider histories, name mismatches and state counts against results known beforehand."""

from __future__ import annotations

from datetime import date

from provmaster.plans.analysis import orgs_by_state
from provmaster.plans.build import dim_npi, provider_versions
from provmaster.plans.relationships import name_mismatches


def test_versions_follow_update_dates(spark):
    rows = [("1", "Old", "01/05/2026", "a"), ("1", "Old", "01/09/2026", "b"),
            ("1", "New", "02/01/2026", "c"), ("1", "Old", "03/01/2026", "d"),
            ("1", "Older", "unreadable", "e"), ("1", "Oldest", None, "d"),
            ("1", "Beaten", "02/01/2026", "b"), ("1", "New", "02/01/2026", "c"),
            ("2", None, None, "a")]
    registry = spark.createDataFrame(rows, "npi string, org_name string, last_update string, source_file string")
    registry = registry.selectExpr("*", "'2' as entity_type", "'A' as code_1", "'Y' as switch_1")
    got = provider_versions(registry)
    assert sorted((r.npi, r.version, r.org_name, r.valid_from, r.valid_to, r.is_current)
                  for r in got.collect()) == [
        ("1", 1, "Older", None, date(2026, 1, 5), False),
        ("1", 2, "Old", date(2026, 1, 5), date(2026, 2, 1), False),
        ("1", 3, "New", date(2026, 2, 1), date(2026, 3, 1), False),
        ("1", 4, "Old", date(2026, 3, 1), None, True),
        ("2", 1, None, None, None, True)]
    dims = dim_npi(registry)
    assert sorted(map(str, got.where("is_current").select(dims.columns).collect())) == \
        sorted(map(str, dims.collect()))


def test_only_differing_names_are_reported(spark):
    enrollments = spark.createDataFrame([
        ("1", "E1", None, "Ana", "Lee"), ("1", "E2", "", "Bo", "Chen"), ("1", "E2", "", "Bo", "Chen"),
        ("2", None, "Harbor Clinic Inc", None, None), ("2", "E3", "Tidal Imaging", "Ana", "Lee"),
        ("2", "E4", "The", None, None), ("9", "E5", "Unknown", None, None)],
        "npi string, enrollment_id string, org_name string, first_name string, last_name string")
    dims = spark.createDataFrame([("1", "1", None, "LEE, ANA"), ("2", "2", "Clinic Harbor", "")],
                                 "npi string, entity_type string, org_name string, individual_name string")
    got = name_mismatches(enrollments, dims).collect()
    assert {(r.npi, r.enrollment_id, r.enrollment_name, r.registry_name) for r in got} == {
        ("1", "E2", "Bo Chen", "LEE, ANA"), ("2", "E3", "Tidal Imaging", "Clinic Harbor")}
    assert len(got) == 2 and all(0 <= r.name_score < 88 for r in got)


def test_states_are_listed_by_falling_counts(spark, sf0001):
    counts = [r[1] for r in orgs_by_state(spark, sf0001).collect()]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
