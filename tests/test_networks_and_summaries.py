"""Core numbers, specialty sets and release summaries against plain Python on made-up rows."""

from __future__ import annotations

import random
import tempfile
from itertools import combinations

import duckdb

from provmaster.operators.cores import core_numbers
from provmaster.plans import specialties, summaries


def test_core_numbers_match_peeling(spark):
    rng = random.Random(5)
    edges = [(f"{rng.randrange(40)}", f"{rng.randrange(12)}") for _ in range(260)]
    edges += [("hub", f"leaf{i}") for i in range(50)] + [("a", None), ("a", "a"), (None, None)]
    near = {}
    for a, b in edges:
        if a and b and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want, left, k = {}, {n: set(m) for n, m in near.items()}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        want[node] = (k, len(near[node]))
        for other in left.pop(node):
            left[other].discard(node)
    found = core_numbers(spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: (r.core, r.neighbours) for r in found.collect()} == want
    assert want["hub"] == (1, 50)
    assert core_numbers(found.selectExpr("node as src", "node as dst")).count() == 0


def test_common_specialty_sets_match_counting(spark):
    rng = random.Random(8)
    held = {i: set(rng.sample("ABCDEF", rng.randint(0, 4))) for i in range(200)}
    rows = [(str(i), code) for i, codes in held.items() for code in codes] * 2 + [("x", ""), ("y", None)]
    found = {(r.given, r.implied): (r.providers, r.confidence, r.lift) for r in specialties.common_sets(
        spark.createDataFrame(rows, "npi string, taxonomy_code string"), 0.05).collect()}
    some = [codes for codes in held.values() if codes]
    holders = lambda codes: sum(set(codes) <= own for own in some)
    want = {}
    for size in range(2, 5):
        for codes in combinations("ABCDEF", size):
            if holders(codes) >= max(2, 0.05 * len(some)):
                for implied in codes:
                    given = [c for c in codes if c != implied]
                    sure = holders(codes) / holders(given)
                    want["; ".join(given), implied] = (holders(codes), sure, sure / (holders(implied) / len(some)))
    assert len(want) > 20 and found.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for key in want for a, b in zip(found[key], want[key]))
    assert specialties.common_sets(spark.createDataFrame([], "npi string, taxonomy_code string")).count() == 0


def test_spans_of_releases_are_estimated_from_summaries(spark, data_root):
    file = data_root / "sf0.01" / "npi_registry.parquet"
    registry = spark.read.parquet(str(file))
    folder = tempfile.mkdtemp(prefix="sketches-")
    first = registry.agg({"source_file": "min"}).first()[0]
    summaries.add_releases(registry.where(registry.source_file == first), folder)
    for _ in range(2):  # adding releases again changes nothing
        summaries.add_releases(registry.where(registry.source_file != first), folder)
    found = {tuple(r)[:3]: r.approx_providers for r in summaries.providers_by_span(spark, folder).collect()}
    exact = {row[:3]: row[3] for row in duckdb.sql(f"""
        WITH r AS (SELECT npi, state, source_file AS f FROM '{file}'), files AS (SELECT DISTINCT f FROM r)
        SELECT a.f, b.f, state, count(DISTINCT npi) FROM files a JOIN files b ON a.f <= b.f
        JOIN r ON r.f BETWEEN a.f AND b.f GROUP BY ALL""").fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(0.02 * n, 10) for key, n in exact.items())
