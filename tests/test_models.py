"""The learned specialties and facility links, on made-up rows and on the given tables."""

from __future__ import annotations

import random

import numpy as np

from provmaster.operators import linkage
from provmaster.plans import models
from provmaster.plans.master import bridge_ccn_npi, dim_ccn, dim_npi
from provmaster.sources.tables import read_table


def test_specialty_model_learns_name_words(spark):
    rng = random.Random(3)
    # made-up organizations whose specialty follows one word of the name
    kinds = {"DENTAL": "122300000X", "CARDIOLOGY": "207RC0000X", "PHARMACY": "333600000X",
             "HOSPICE": "251G00000X"}
    rows = []
    for i in range(1200):
        word = rng.choice(list(kinds))
        name = f"{rng.choice(['North', 'South', 'Lake', 'Hill'])} {word.title()} {rng.choice(['LLC', 'Inc', 'Center'])}"
        code = kinds[word] if i % 10 else None
        rows.append((f"{i:010d}", "2", name, code))
    rows.append(("9999999999", "2", None, "122300000X"))
    dims = spark.createDataFrame(rows, "npi string, entity_type string, org_name string, "
                                       "primary_taxonomy string")
    pred = models.specialty_from_names(dims)
    assert pred.count() == len(rows)
    stats = models.held_out_accuracy(pred).first()
    assert stats.test_rows > 100 and stats.accuracy > 0.95 and stats.accuracy > stats.baseline
    unlabeled = pred.where("split = 'unlabeled'").collect()
    assert unlabeled and all(r.predicted_taxonomy in kinds.values() for r in unlabeled)


def test_specialty_accuracy_counts_held_out_npis(spark):
    # made-up trade names: one word tells the specialty, the last npi's was never learned from
    names = [(f"{i}1", "Tooth Place") for i in range(6)] + [(f"{i}2", "Heart Place") for i in range(3)]
    names += [("105", "TOOTH house"), ("105", "TOOTH house"), ("100", "heart"), ("110", "-"),
              ("115", None), ("120", "Eye")]
    dims = ([(f"{i}1", "2", "T") for i in range(6)] + [(f"{i}2", "2", "H") for i in range(3)]
            + [("105", "2", "T"), ("100", "2", "H"), ("110", "2", "T"), ("115", "2", "T"), ("120", "2", "E")])
    examples = models.trade_name_examples(
        spark.createDataFrame(names, "npi string, trade_name string"),
        spark.createDataFrame(dims, "npi string, entity_type string, primary_taxonomy string"))
    got = {r.taxonomy_code: (r.held_out, r.correct, r.baseline_accuracy)
           for r in models.specialty_accuracy(examples).collect()}
    assert got == {"T": (1, 1, 1.0), "H": (1, 1, 0.0), "E": (1, 0, 0.0), "ALL": (3, 2, 1 / 3)}
    untrained = models.specialty_accuracy(examples.where("npi = '105'")).collect()
    assert {(r.taxonomy_code, r.correct) for r in untrained} == {("T", 0), ("ALL", 0)}


def test_last_decision_on_a_pair_counts(spark):
    # made-up reviews
    reviews = [("A", "1", "accepted", "2026-01-02"), ("A", "1", "rejected", "2026-01-01"),
               ("B", "1", "accepted", "2026-01-01"), ("B", "1", "rejected", "2026-01-01"),
               ("C", "1", None, "2026-01-09"), ("D", "1", "accepted", None),
               ("D", "1", "rejected", "2025-01-01"), ("E", "1", "Accepted", "2025-01-01")]
    got = models.review_decisions(spark.createDataFrame(
        reviews, "ccn string, npi string, decision string, reviewed_on string")).collect()
    assert {(r.ccn, r.is_match) for r in got} == {("A", True), ("B", False), ("D", False)}


def test_learned_links_make_no_more_errors_than_the_cutoff(spark, data_root):
    got = {r.method: r for r in models.link_match_model_quality(spark, str(data_root / "sf0.1")).collect()}
    assert got["model"].pairs == got["cutoff_88"].pairs > 100
    assert got["model"].errors <= got["cutoff_88"].errors


def test_each_facility_gets_one_likeliest_organization(spark, sf001):
    links = models.link_match_model(spark, sf001)
    assert 0 < links.count() == links.select("ccn").distinct().count()


def test_learned_links_reach_beyond_the_postal_area(spark, sf001):
    links = models.link_match_model(spark, sf001).where("model_link").select("ccn", "npi")
    linked = models.pair_features(links, dim_ccn(spark, sf001), dim_npi(spark, sf001))
    assert linked.where("same_zip = 0").count() > 0


def test_only_likely_pairs_are_compared(spark):
    # made-up names and addresses; HOSPITAL is common, and nobody else writes OKA
    facilities = spark.createDataFrame(
        [("A", "Oak Hospital", "1 Elm St"), ("B", "Oka Hospital", "2  elm st"), ("C", None, " "), ("D", "Hospital", None)],
        "ccn string, name string, addr string")
    organizations = spark.createDataFrame(
        [("1", "Hospital Oak Oak", "9 Ash St"), ("2", "Fir Hospital", "2 Elm St"), ("3", None, None), ("4", "Pine", " ")],
        "npi string, org_name string, addr1 string")
    pairs = linkage.likely_pairs(facilities, organizations).collect()
    assert sorted(tuple(p) for p in pairs) == [("A", "1"), ("B", "2"), ("D", "1"), ("D", "2")]


def test_link_quality_without_held_out_reviews_has_both_methods(spark, sf001):
    pairs = spark.createDataFrame([("00000X", "1", True)], "ccn string, npi string, is_match boolean")
    decided = models.pair_features(pairs, dim_ccn(spark, sf001), dim_npi(spark, sf001)).where("false")
    found = {r.method: (r.pairs, r.errors, r.precision, r.recall) for r in models.link_quality(decided).collect()}
    assert found == {"cutoff_88": (0, 0, None, None), "model": (0, 0, None, None)}
