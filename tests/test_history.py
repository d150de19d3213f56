"""Joins by time, review identities, shared addresses and build comparison.

The providers, dates and addresses are made up for these tests.
"""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

from provmaster.operators.intervals import in_force, overlapping_pairs
from provmaster.plans import history, releases
from provmaster.schemas import MASTER_COLUMNS, REGISTRY_COLUMNS

DAY = date(2020, 1, 1)


def _registry(spark, rows):
    """Registry rows given as dicts; columns left out are NULL."""
    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in rows], schema)


def test_version_in_force_and_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    day = lambda: DAY + timedelta(rng.randrange(60))
    versions, spans = [], []
    for key in "abcd":
        dates = [None, *sorted({day() for _ in range(rng.randint(0, 6))})][rng.randrange(2):]
        versions += [(key, since, i) for i, since in enumerate(dates)]
        spans += [(key, since, until, rng.choice("xy")) for since, until in zip(dates, [*dates[1:], None])]
    events = [(rng.choice("abcde"), rng.choice([None, day()]), i % 7) for i in range(200)]
    held = in_force(spark.createDataFrame(events, "k string, at date, n int"),
                    spark.createDataFrame(versions, "k string, since date, v int"), ["k"], "at", "since")
    got = [(r.k, r["at"], r.n, r.in_force.v if r.in_force else None) for r in held.collect()]
    want = [(k, at, n, max((v for key, since, v in versions if key == k and at and (not since or since <= at)),
                           default=None)) for k, at, n in events]
    assert sorted(got, key=str) == sorted(want, key=str)

    table = spark.createDataFrame(spans, "k string, since date, until date, place string")
    pairs = [(r.a.k, r.a.since, r.b.k, r.b.since) for r in
             overlapping_pairs(table, ["place"], "k", "since", "until", bin_days=9).collect()]
    early, late = DAY - timedelta(1), DAY + timedelta(999)
    want = [(k, s, m, t) for k, s, e, p in spans for m, t, f, q in spans
            if k < m and p == q and (s or early) < (f or late) and (t or early) < (e or late)]
    assert len(pairs) > 5 and sorted(pairs, key=str) == sorted(want, key=str)


def test_overlapping_pairs_never_broadcast_a_side(spark):
    table = spark.createDataFrame([("a", DAY, None, "x"), ("b", DAY, None, "x")],
                                  "k string, since date, until date, place string")
    pairs = overlapping_pairs(table, ["place"], "k", "since", "until")
    assert "SortMergeJoin" in (plan := pairs._jdf.queryExecution().executedPlan().toString())
    assert "BroadcastHashJoin" not in plan and pairs.count() == 1


def test_reviews_show_the_identity_of_their_day(spark):
    org = {"npi": "1", "entity_type": "2", "org_name": "Old Name", "addr1": "1 A St", "city": "X", "zip": "12345-6789"}
    registry = _registry(spark, [
        {**org, "last_update": "01/10/2024", "source_file": "a"},
        {**org, "last_update": "02/10/2024", "source_file": "b", "org_name": "New Name"},
        {**org, "npi": "2", "last_update": None, "source_file": "a"}])
    reviews = [("F", "1", "accepted", "2024-01-09"), ("F", "1", "accepted", "2024-02-09"),
               ("F", "1", None, "2024-02-10"), ("F", "1", None, "2024-02-10"), ("G", "1", "rejected", "soon"),
               ("G", "2", "rejected", "1999-01-01"), ("G", "3", "rejected", "2024-02-10"), ("G", "2", "accepted", None)]
    found = history.reviewed_identities(
        spark.createDataFrame(reviews, "ccn string, npi string, decision string, reviewed_on string"), registry)
    none, place = (None,) * 6, ("1 A St", "X", "12345")
    assert sorted([tuple(r) for r in found.collect()], key=str) == sorted([
        (*reviews[0], *none), (*reviews[1], 1, "Old Name", *place, True), (*reviews[2], 2, "New Name", *place, False),
        (*reviews[4], *none), (*reviews[5], 1, "Old Name", *place, False), (*reviews[6], *none),
        (*reviews[7], *none)], key=str)


def test_providers_at_one_address(spark):
    at = lambda npi, street, day, zip5="12345": {
        "npi": npi, "entity_type": "1", "addr1": street, "zip": zip5, "last_update": day, "source_file": day and day[6:]}
    registry = _registry(spark, [
        at("1", " Main  St", "01/01/2020"), at("1", "Side St", "01/01/2022"), at("2", "main st", "01/01/2021"),
        at("3", "MAIN ST ", "01/01/2022"), at("4", "Main St", None), at("5", "", None), at("6", None, None),
        at("7", "Main St", "01/01/2021", "99999")])
    found = {tuple(r) for r in history.colocated_versions(registry).collect()}
    day = lambda year: date(year, 1, 1)
    assert found == {("1", 1, "2", 1, day(2021), day(2022)), ("1", 1, "4", 1, day(2020), day(2022)),
                     ("2", 1, "3", 1, day(2022), None), ("2", 1, "4", 1, day(2021), None),
                     ("3", 1, "4", 1, day(2022), None)}


def test_builds_are_compared_by_what_differs(spark):
    numbers = {"taxonomy_count", "reassignment_out_count", "reassignment_in_count"}
    schema = ", ".join(f"{c} {'long' if c in numbers else 'string'}" for c in MASTER_COLUMNS)
    row = lambda npi, **own: tuple({"npi": npi, "taxonomy_count": 1, **own}.get(c) for c in MASTER_COLUMNS)
    rows = [row(str(i), city="X") for i in range(50)]
    old = [*rows, row("gone"), row("a", state=None, city=""), row("b", city="Y", taxonomy_count=2)]
    new = [*rows, row("new"), row("a", state="", city=""), row("b", city="Z", taxonomy_count=3)]
    folders = [tempfile.mkdtemp(prefix="build-") for _ in range(2)]
    for folder, own in zip(folders, (old, new)):
        releases.publish_master(spark.createDataFrame(own, schema), folder)
    compared = lambda a, b: {tuple(r) for r in releases.compare_builds(spark, a, b).collect()}
    changed = {("a", "changed", "state"), ("b", "changed", "city; taxonomy_count")}
    assert compared(*folders) == changed | {("gone", "removed", ""), ("new", "added", "")}
    assert compared(*reversed(folders)) == changed | {("gone", "added", ""), ("new", "removed", "")}
    assert compared(folders[0], folders[0]) == set()
    assert sorted(releases.published_master(spark, folders[0]).collect(), key=str) == sorted(
        spark.createDataFrame(old, schema).collect(), key=str)
