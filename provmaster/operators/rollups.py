"""Per-key rollups of the normalized tables into list and count columns.

Each rollup is grouped before it is joined to the provider spine, so joins never fan
out. Lists are collected with `collect_set` / `collect_list` (partial aggregation on the
map side), sorted, and joined into text only at the end; lists that can grow very long
for one key are sorted in pieces first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.schemas import GAP_ROWS, LIST_SEPARATOR, TIN_PRESENT, TIN_SUPPRESSED

SEP = LIST_SEPARATOR


def _filled(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def taxonomy_rollup(bridge: DataFrame) -> DataFrame:
    """Per npi: labels (code, '*' when primary) ordered by slot then label, and the
    number of distinct codes. Repeats from repeated registry rows are kept.

    Repeated slots are counted first, which Spark does before it shuffles them, so an npi
    repeated on very many registry rows sends each of its labels once.
    """
    counted = bridge.groupBy("npi", "slot", "taxonomy_code", "is_primary").agg(
        F.count(F.lit(1)).cast("int").alias("n"))
    label = F.concat(F.col("taxonomy_code"), F.when(F.col("is_primary"), F.lit("*"))
                     .otherwise(F.lit("")))
    grouped = counted.groupBy("npi").agg(
        F.array_sort(F.collect_list(F.struct("slot", label.alias("s"), "n"))).alias("_e"),
        F.collect_set("taxonomy_code").alias("_codes"))
    labels = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["s"], e["n"])))
    return grouped.select(
        "npi",
        F.array_join(labels, SEP).alias("all_taxonomies"),
        F.size("_codes").cast("long").alias("taxonomy_count"),
    )


def outbound_rollup(rel: DataFrame, skip_blank_npis: bool = False) -> DataFrame:
    """Per individual npi: distinct billing npis, distinct billing names, and their count.

    The two lists are sorted independently and do not line up. Names that are NULL or ''
    are skipped; with `skip_blank_npis`, '' billing npis are skipped too, though not the
    names beside them.
    """
    edges = rel.where(F.col("ind_npi").isNotNull() & F.col("bill_npi").isNotNull())
    billing = F.col("bill_npi")
    if skip_blank_npis:
        billing = F.when(billing != "", billing)
    named = F.when(_filled("bill_org_name"), F.col("bill_org_name"))
    out = edges.groupBy("ind_npi").agg(
        F.array_sort(F.collect_set(billing)).alias("_npis"),
        F.array_sort(F.collect_set(named)).alias("_orgs"),
    )
    return out.select(
        "ind_npi",
        F.array_join("_npis", SEP).alias("billing_npis"),
        F.array_join("_orgs", SEP).alias("billing_orgs"),
        F.size("_npis").cast("long").alias("out_count"),
    )


def sorted_distinct_lists(pairs: DataFrame, key: str, value: str, prefix_chars: int = 4) -> DataFrame:
    """Per key, its distinct values sorted by code point and joined, and their count.

    Built in two levels so a very large key is not sorted in one task: values are first
    grouped by (key, first `prefix_chars` characters), which removes repeats and sorts
    each chunk in parallel; the chunks of a key are then concatenated in prefix order,
    which is already the values' code-point order. Only the final joining of a key's
    chunks, the output cell itself, happens in one place.
    """
    chunks = (pairs.where(F.col(value).isNotNull())
              .groupBy(key, F.substring(value, 1, prefix_chars).alias("_p"))
              .agg(F.array_sort(F.collect_set(value)).alias("_v")))
    chunks = chunks.select(key, "_p", F.array_join("_v", SEP).alias("_s"),
                           F.size("_v").alias("_n"))
    per_key = chunks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_p", "_s")))
                                      .alias("_c"), F.sum("_n").cast("long").alias("count"))
    return per_key.select(key, F.array_join(F.transform("_c", lambda c: c["_s"]), SEP)
                          .alias("joined"), "count")


def inbound_rollup(rel: DataFrame, skip_blank_npis: bool = False) -> DataFrame:
    """Per billing npi: distinct individual npis reassigning to it, and their count.

    A few very large organizations receive a large share of all edges; their member
    lists are assembled in two levels (see `sorted_distinct_lists`).
    """
    edges = rel.where(F.col("ind_npi").isNotNull() & F.col("bill_npi").isNotNull())
    if skip_blank_npis:
        edges = edges.where(F.col("ind_npi") != "")
    lists = sorted_distinct_lists(edges.select("bill_npi", "ind_npi"), "bill_npi", "ind_npi")
    return lists.select("bill_npi", F.col("joined").alias("from_npis"),
                        F.col("count").alias("in_count"))


def link_rollup(bridge_ccn: DataFrame) -> DataFrame:
    """Per npi: aligned lists of linked ccns, facility names and scores, ordered by ccn.

    Scores are written as shortest round-trip decimal text ('100.0'); nothing is
    deduplicated.
    """
    links = F.array_sort(F.collect_list(F.struct(
        F.col("ccn"), F.coalesce(F.col("facility_name"), F.lit("")).alias("name"),
        F.col("match_score").cast("string").alias("score"))))
    out = bridge_ccn.where(F.col("npi").isNotNull()).groupBy("npi").agg(links.alias("_l"))
    return out.select(
        "npi",
        F.array_join(F.transform("_l", lambda e: e["ccn"]), SEP).alias("linked_ccns"),
        F.array_join(F.transform("_l", lambda e: e["name"]), SEP).alias("linked_ccn_names"),
        F.array_join(F.transform("_l", lambda e: e["score"]), SEP).alias("ccn_match_scores"),
        F.size("_l").cast("long").alias("link_count"),
    )


def coverage_report(dim_npi: DataFrame, bridge_tax: DataFrame, rel: DataFrame,
                    dim_ccn: DataFrame, bridge_ccn: DataFrame) -> DataFrame:
    """Twelve (metric, value) rows: ten counts over the five tables and two gap rows.

    The five tables are tagged and unioned with only the two columns the counts need,
    then counted in a single aggregate, so the report costs one pass and one tiny
    shuffle, with no joins between the one-row results.
    """
    def tagged(df: DataFrame, tag: int, et: str | None = None, tin: str | None = None):
        return df.select(F.lit(tag).alias("t"),
                         (F.col(et) if et else F.lit(None).cast("string")).alias("et"),
                         (F.col(tin) if tin else F.lit(None).cast("string")).alias("tin"))

    rows = (tagged(dim_npi, 1, "entity_type", "tin_status")
            .unionByName(tagged(bridge_tax, 2))
            .unionByName(tagged(rel, 3))
            .unionByName(tagged(dim_ccn, 4))
            .unionByName(tagged(bridge_ccn, 5)))
    t, et, tin = F.col("t"), F.col("et"), F.col("tin")
    counts = rows.agg(
        F.count_if(t == 1).alias("npi_total"),
        F.count_if((t == 1) & (et == "1")).alias("npi_type1"),
        F.count_if((t == 1) & (et == "2")).alias("npi_type2"),
        F.count_if((t == 1) & (tin == TIN_PRESENT)).alias("npi_with_tin"),
        F.count_if((t == 1) & (tin == TIN_SUPPRESSED)).alias("npi_tin_suppressed"),
        F.count_if(t == 2).alias("taxonomy_edges"),
        F.count_if(t == 3).alias("reassignment_edges"),
        F.count_if(t == 4).alias("ccn_total"),
        F.count_if(t == 5).alias("ccn_npi_bridged"),
    ).withColumn("ccn_unbridged", F.col("ccn_total") - F.col("ccn_npi_bridged"))
    metrics = ["npi_total", "npi_type1", "npi_type2", "npi_with_tin", "npi_tin_suppressed",
               "taxonomy_edges", "reassignment_edges", "ccn_total", "ccn_npi_bridged",
               "ccn_unbridged"]
    entries = [F.struct(F.lit(i).alias("ord"), F.lit(m).alias("metric"),
                        F.col(m).cast("string").alias("value"))
               for i, m in enumerate(metrics)]
    entries += [F.struct(F.lit(len(metrics) + i).alias("ord"), F.lit(m).alias("metric"),
                         F.lit(v).alias("value"))
                for i, (m, v) in enumerate(GAP_ROWS)]
    report = counts.select(F.inline(F.array(*entries)))
    return report.orderBy("ord").select("metric", "value")
