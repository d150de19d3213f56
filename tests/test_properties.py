"""Properties of the scorer and the jobs, checked against brute force, and plan shapes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from provmaster.functions import similarity as sim
from provmaster.operators import linkage
from provmaster.plans import linking, master, registry, relationships


def lcs_textbook(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ch == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = (df.withColumn("ai", sim.char_indices("a")).withColumn("am", sim.pattern_masks("ai"))
          .withColumn("bi", sim.char_indices("b")).withColumn("al", F.length("a")))
    return [r[0] for r in df.select(sim.lcs_length("al", "am", "bi")).collect()]


def test_lcs_matches_textbook_including_long_names(spark):
    rng = random.Random(7)
    alphabet = "ABC DE12"
    pairs = []
    for _ in range(600):
        la = rng.choice([0, 1, 7, 40, 61, 62, 63, 100, 124, 125, 190])
        lb = rng.randint(0, 190)
        pairs.append(("".join(rng.choice(alphabet) for _ in range(la)),
                      "".join(rng.choice(alphabet) for _ in range(lb))))
    got = _scores(spark, pairs)
    assert got == [lcs_textbook(a, b) for a, b in pairs]
    assert _scores(spark, [(b, a) for a, b in pairs]) == got


SCORE_VECTORS = [
    ("RIVERSIDE REGIONAL HOSP REHABILITATION UNIT", "RIVERSIDE REGIONAL HOSPITAL REHAB UNIT", 34),
    ("RIVERSIDE REGIONAL HOSP REHABILITATION UNIT", "RIVERSIDE REGIONAL HOSPITAL", 23),
    ("ST MARY S HOSPITAL", "ST MARYS HOSPITAL", 17),
    ("MERCY CLINIC", "MERCY CLINICAL", 12),
    ("VALLEY CENTER", "VALLEY CENTRE", 12),
    ("ABCDEFGHIJKLMNOPQRSTUVWXY", "ABCDEFGHIJKLMNOPQRSTUV123", 22),
    ("ABCDEFGHIJKLMNOPQRSTUVWXY", "ABCDEFGHIJKLMNOPQRSTU0123", 21),
]


def _token_sorted(name: str) -> str:
    return " ".join(sorted(name.split(" ")))


def test_score_vectors(spark):
    pairs = [(_token_sorted(a), _token_sorted(b)) for a, b, _ in SCORE_VECTORS]
    assert [lcs_textbook(a, b) for a, b in pairs] == [x for _, _, x in SCORE_VECTORS]
    assert _scores(spark, pairs) == [x for _, _, x in SCORE_VECTORS]


def test_length_bound_drops_no_link(spark, sf001):
    d_ccn, d_npi = master.dim_ccn(spark, sf001), master.dim_npi(spark, sf001)
    bounded = linkage.best_match(linkage.scored_pairs(d_ccn, d_npi, 88.0), 88.0)
    unbounded = linkage.best_match(linkage.scored_pairs(d_ccn, d_npi), 88.0)
    assert Counter(map(tuple, bounded.collect())) == Counter(map(tuple, unbounded.collect()))


def test_salted_join_equals_broadcast_join(spark, sf001):
    d_ccn, d_npi = master.dim_ccn(spark, sf001), master.dim_npi(spark, sf001)
    broadcast = linkage.scored_pairs(d_ccn, d_npi)
    salted = linkage.scored_pairs(d_ccn.repartition(3), d_npi.repartition(5),
                                  broadcast_rows=0, salt_buckets=7)
    assert Counter(map(tuple, broadcast.collect())) == Counter(map(tuple, salted.collect()))


def test_master_rows_equal_dim_rows(spark, sf001):
    m = master.provider_master(spark, sf001)
    assert m.count() == master.dim_npi(spark, sf001).count() == m.select("npi").distinct().count()


def test_each_ccn_linked_at_most_once_and_report_adds_up(spark, sf001):
    bridge = master.bridge_ccn_npi(spark, sf001)
    assert bridge.count() == bridge.select("ccn").distinct().count()
    report = {r.metric: r.value for r in master.coverage_report(spark, sf001).collect()}
    assert int(report["ccn_npi_bridged"]) + int(report["ccn_unbridged"]) == int(report["ccn_total"])


def test_approx_providers_within_error(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = {r.state: r.approx_providers
           for r in registry.approx_providers_by_state(spark, folder).collect()}
    exact = dict(duckdb.sql(f"SELECT state, count(DISTINCT npi) FROM "
                            f"read_parquet('{folder}/npi_registry.parquet') GROUP BY state").fetchall())
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= max(0.02 * n, 10), state


def test_heavy_hitters_bounds(spark, sf001):
    got = dict(map(tuple, registry.taxonomy_heavy_hitters(spark, sf001).collect()))
    exact = Counter(r.taxonomy_code for r in master.bridge_npi_taxonomy(spark, sf001).collect())
    n = sum(exact.values())
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_quantiles_within_rank_error(spark, sf001):
    scores = sorted(r[0] for r in linking.pair_similarity(spark, sf001).select("match_score").collect())
    n = len(scores)
    for q, s in linking.match_score_quantiles(spark, sf001).collect():
        assert s in scores
        ranks = {x: sum(1 for y in scores if y <= x) for x in set(scores)}
        inside = {x for x, rank in ranks.items() if (q - 0.01) * n <= rank <= (q + 0.01) * n}
        # where ties leave no score in the window, the tied value that spans it is meant
        assert s in inside if inside else s == min(x for x, r in ranks.items() if r >= q * n)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder_name):
    folder = str(data_root / folder_name)
    rel = master.rel_reassignment(spark, folder)
    edges = [(r.ind_npi, r.bill_npi) for r in rel.where("ind_npi is not null and bill_npi is not null")
             .select("ind_npi", "bill_npi").collect()]
    expected = _union_find(edges)
    got = {r.npi: (r.component_id, r.component_size)
           for r in relationships.reassignment_components(spark, folder).collect()}
    assert got == expected


def test_parent_chain_roots_match_walk(spark, sf001):
    snapshot = registry.merged_snapshot(master.src.registry(spark, sf001))
    links = registry.parent_links(master.b.dim_npi(snapshot, assume_unique=True))
    parent = {r.npi: r.parent_npi for r in links.collect() if r.parent_npi is not None}
    expected = {}
    for start in parent:
        seen, node, depth = {start}, parent[start], 1
        while node in parent and node not in seen:
            seen.add(node)
            node, depth = parent[node], depth + 1
        expected[start] = (None, None) if node in parent else (node, depth)
    got = {r.npi: (r.root_npi, r.depth) for r in registry.parent_chain_roots(spark, sf001).collect()}
    assert got == expected


def test_bridge_sorted_is_ordered(spark, sf001):
    keys = [(r.npi, r.slot) for r in master.bridge_sorted(spark, sf001).collect()]
    assert keys == sorted(keys)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, sf001):
    for df in (master.provider_master(spark, sf001), linking.pair_similarity(spark, sf001),
               master.bridge_ccn_npi_exact(spark, sf001)):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_unpivot_scans_registry_once(spark, sf001):
    plan = _plan(master.bridge_npi_taxonomy(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Generate" in plan


def test_registry_filters_reach_the_scan(spark, sf001):
    plan = _plan(master.parquet_state_slice(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(entity_type), EqualTo(state,IL)" in plan


def _brute_pairs(items, threshold):
    out = {}
    for i, (ia, ba, a) in enumerate(items):
        for ib, bb, b in items[i + 1:]:
            if ba != bb or len(a) + len(b) == 0:
                continue
            s = 200 * lcs_textbook(a, b) / (len(a) + len(b))
            if s >= threshold:
                out[(min(ia, ib), max(ia, ib))] = s
    return out


@pytest.mark.parametrize("threshold", [88.0, 70.0, 40.0])
def test_similarity_join_equals_all_pairs(spark, threshold):
    from provmaster.operators.simjoin import similar_pairs
    rng = random.Random(11)
    words = ["MERCY", "CLINIC", "CLINICAL", "VALLEY", "CENTER", "CENTRE", "A", "B", "ST",
             "HOSPITAL", "HOSP", "X"]
    items = []
    for i in range(160):
        name = " ".join(sorted(rng.choice(words) for _ in range(rng.randint(1, 4))))
        items.append((f"{i:04d}", rng.choice(["11111", "22222", ""]), name))
    items.append(("9998", "11111", "X"))
    items.append(("9999", "11111", "X"))
    df = spark.createDataFrame(items, "id string, block string, name string")
    got = {(r.id_a, r.id_b): r.match_score for r in similar_pairs(df, threshold).collect()}
    want = _brute_pairs(items, threshold)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_org_name_clusters_equal_brute_force(spark, data_root):
    from provmaster.functions.text import postal_prefix, token_sorted_name
    folder = str(data_root / "odd")
    snap = registry.merged_snapshot(master.src.registry(spark, folder))
    nodes = [(r.npi, r.zip5, r.name) for r in snap.where("entity_type = '2'").select(
        "npi", postal_prefix("zip").alias("zip5"), token_sorted_name("org_name").alias("name"))
        .collect() if r.name]
    pairs = _brute_pairs(nodes, 88.0)
    expected = _union_find(list(pairs))
    for npi, _, _ in nodes:
        expected.setdefault(npi, (npi, 1))
    got = {r.npi: (r.cluster_id, r.cluster_size) for r in registry.org_name_clusters(spark, folder).collect()}
    assert got == expected


def test_rank_limits_run_before_the_shuffle(spark, sf001):
    for df in (master.dim_npi(spark, sf001), master.bridge_ccn_npi(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("WindowGroupLimit") >= 2


def test_linking_broadcasts_small_facility_side_and_salts_otherwise(spark, sf001):
    d_ccn, d_npi = master.dim_ccn(spark, sf001), master.dim_npi(spark, sf001)
    small = linkage.scored_pairs(d_ccn, d_npi)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in small.lower()
    salted = linkage.scored_pairs(d_ccn, d_npi, broadcast_rows=0, salt_buckets=4)
    text = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in text
