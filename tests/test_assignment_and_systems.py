"""One-to-one links, health systems and outside data against brute force and rows written by hand.

The providers, names and amounts are made up for these tests.
"""

from __future__ import annotations

import random
from functools import cache

from provmaster.operators import linkage
from provmaster.operators.assignment import best_shares
from provmaster.plans import enrichment, linking, systems

ORG = "npi string, entity_type string, org_name string, zip5 string"


def _best_total(gains):
    """The greatest sum of a one-to-one choice, by trying every choice."""
    rows = sorted({a for a, _ in gains})
    columns = sorted({b for _, b in gains})

    @cache
    def best(i, taken):
        if i == len(rows):
            return 0.0
        free = [j for j, b in enumerate(columns) if (rows[i], b) in gains and not taken >> j & 1]
        return max([best(i + 1, taken)] + [gains[rows[i], columns[j]] + best(i + 1, taken | 1 << j) for j in free])

    return best(0, 0)


def test_shares_have_the_greatest_total():
    rng = random.Random(3)
    for _ in range(300):
        left = {f"a{i}": rng.randint(1, 3) for i in range(rng.randint(1, 3))}
        right = {f"b{i}": rng.randint(1, 3) for i in range(rng.randint(1, 3))}
        gains = {(a, b): rng.choice([1, 5, 88, 90.5, 99, 100, 100 / 3])
                 for a in left for b in right if rng.random() < 0.7}
        shares = best_shares(gains, left, right)
        for side, sizes in enumerate((left, right)):
            for group, size in sizes.items():
                assert sum(n for pair, n in shares.items() if pair[side] == group) <= size
        single = {((a, i), (b, j)): gain for (a, b), gain in gains.items() for i in range(left[a]) for j in range(right[b])}
        assert abs(sum(gains[pair] * n for pair, n in shares.items()) - _best_total(single)) < 1e-6


def test_a_long_chain_of_groups_is_not_searched_again_for_each():
    class Counted(dict):
        read = 0

        def __getitem__(self, pair):
            self.read += 1
            return super().__getitem__(pair)

    n = 400
    gains = Counted({(f"a{i}", f"b{j}"): 100.0 - (j - i) for i in range(n) for j in (i, i + 1)})
    shares = best_shares(gains, {f"a{i}": 1 for i in range(n)}, {f"b{j}": 1 for j in range(n + 1)})
    assert shares == {(f"a{i}", f"b{i}"): 1 for i in range(n)}
    assert gains.read < 20 * len(gains)


def test_facilities_get_an_organization_of_their_own(spark):
    rng = random.Random(6)
    names = ["RIVERSIDE CLINIC", "RIVERSIDE CLINICS", "RIVERSIDE CLINICAL", "CLINIC RIVERSIDE", "RIVER SIDE CLINIC",
             "RIVERSIDES CLINICS", "Riverside Clinic, Inc.", "RIVERSIDE CLIN", "HARBOR HOME", "HARBOR HOMES", "THE", "", None]
    fac = [(f"F{i:02}", rng.choice(names), rng.choice(["1", "2", ""])) for i in range(24)]
    org = [(f"{i:02}", rng.choice("2221"), rng.choice(names), rng.choice(["1", "2", ""])) for i in range(30)]
    d_ccn = spark.createDataFrame(fac, "ccn string, name string, zip5 string")
    d_npi = spark.createDataFrame(org, ORG)
    found = linking.assigned_facilities(d_ccn, d_npi).collect()
    scores = {(r.ccn, r.npi): r.match_score for r in linkage.scored_pairs(d_ccn, d_npi).collect()
              if r.match_score >= 88}
    assert len(found) > 8 and len({r.ccn for r in found}) == len({r.npi for r in found}) == len(found)
    assert all(abs(scores[r.ccn, r.npi] - r.match_score) < 1e-9 for r in found)
    assert abs(sum(r.match_score for r in found) - _best_total(scores)) < 1e-6
    assert linking.assigned_facilities(d_ccn.limit(0), d_npi).count() == 0


def test_many_copies_are_paired_without_scoring_each(spark):
    d_ccn = spark.range(300).selectExpr("concat('F', id) ccn", "'HARBOR HOME' name", "'1' zip5")
    d_npi = spark.range(2000).selectExpr("string(id) npi", "'2' entity_type", "'Harbor Home' org_name", "'1' zip5")
    found = linking.assigned_facilities(d_ccn, d_npi).collect()
    assert len({r.ccn for r in found}) == len({r.npi for r in found}) == len(found) == 300


def test_health_systems_count_members_once(spark):
    rows = [("1", "2", "Top Inc", None, None), ("2", "2", "Middle", "Y", "TOP"), ("3", "2", "Low", "Y", "middle"),
            ("4", "2", "Alone", "N", None), ("5", "2", "Loop A", "Y", "Loop B"), ("6", "2", "Loop B", "Y", "Loop A"),
            ("7", "1", None, None, None), ("8", "2", None, "Y", "Nobody")]
    dims = spark.createDataFrame(rows, "npi string, entity_type string, org_name string, is_subpart string, parent_lbn string")
    links = spark.createDataFrame([("F1", "3"), ("F2", "1"), ("F3", "5"), ("F4", "8")], "ccn string, npi string")
    edges = spark.createDataFrame([("p", "1"), ("p", "2"), ("p", "2"), ("q", "3"), ("p", "4"), (None, "4"), ("", "4"),
                                   ("r", None), ("r", "6"), ("r", "99")], "ind_npi string, bill_npi string")
    assert {tuple(r) for r in systems.health_systems(dims, links, edges).collect()} == {
        ("1", "Top Inc", 3, 2, 2), ("4", "Alone", 1, 0, 1), ("8", None, 1, 1, 0)}


def test_ids_are_found_by_name_and_never_guessed(spark):
    registry = spark.createDataFrame([
        ("1", "2", "Mercy Clinic, LLC", None, None, "IL"), ("1", "2", "Mercy Clinic", None, None, "il "),
        ("2", "2", "Twin Care", None, None, "IL"), ("3", "2", "TWIN CARE", None, None, "IL"),
        ("4", "1", None, "Ann", "O'Hara", "TX"), ("5", "1", "Mercy Clinic", "Bo", None, None), ("6", "", "Mercy Clinic", None, None, "IL"),
    ], "npi string, entity_type string, org_name string, first_name string, last_name string, state string")
    listed = spark.createDataFrame([
        ("organization", "MERCY  CLINIC", " il"), ("organization", "mercy clinic", "IL"), ("organization", "Twin Care", "IL"),
        ("organization", "Mercy Clinic", "TX"), ("organization", "Mercy Clinic", None), ("person", "ann o hara", "TX"),
        ("person", "O'Hara Ann", "TX"), ("person", "Bo", None), ("person", None, "TX"), ("organization", "The Inc", "IL"),
    ], "kind string, name string, state string")
    assert sorted(tuple(r) for r in enrichment.ids_by_name(listed, registry).collect()) == [
        ("organization", "MERCY CLINIC", "", 0, None), ("organization", "MERCY CLINIC", "IL", 1, "1"),
        ("organization", "MERCY CLINIC", "TX", 0, None), ("organization", "TWIN CARE", "IL", 2, None),
        ("person", "ANN O HARA", "TX", 1, "4"), ("person", "BO", "", 0, None), ("person", "O HARA ANN", "TX", 0, None)]


def test_inpatient_use_keeps_every_facility(spark):
    nan = float("nan")
    lines = spark.createDataFrame([
        ("F1", "9", 2.0, 10.0), ("F1", "9", 2.0, 10.0), ("F1", "10", 4.0, 1.0), ("F1", "1", nan, 1.0), ("F1", "1", 9.0, None),
        ("F1", None, 9.0, 1.0), ("F2", "5", 0.0, 7.0), ("F9", "5", 1.0, 7.0), (None, "5", 1.0, 7.0)],
        "ccn string, drg string, discharges double, average_payment double")
    found = enrichment.inpatient_use(lines, spark.createDataFrame([("F1",), ("F2",), ("F3",)], "ccn string"),
                                     spark.createDataFrame([("F1", "1")], "ccn string, npi string"))
    assert {tuple(r) for r in found.collect()} == {
        ("F1", "1", 8.0, 44.0, 5.5, "10"), ("F2", None, 0.0, 0.0, None, "5"), ("F3", None, 0.0, 0.0, None, None)}
