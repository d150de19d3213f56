"""Registry maintenance and profiling jobs: snapshots, releases, quality and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provmaster.functions.codes import is_ten_digits, npi_check_digit_ok, tin_status, type_label
from provmaster.functions.text import normalize_name, postal_prefix, token_sorted_name
from provmaster.operators import dedup, graph, rollups, simjoin
from provmaster.plans import build as b
from provmaster.plans.master import bridge_npi_taxonomy, dim_npi
from provmaster.schemas import LIST_SEPARATOR, REGISTRY_COLUMNS, SLOT_COUNT, TIN_PRESENT
from provmaster.session import new_output_dir, shared_dir
from provmaster.sources import sinks
from provmaster.sources import tables as src
from provmaster.streaming.registry import apply_release, current_table


def registry_dedup_by_npi(spark: SparkSession, folder: str) -> DataFrame:
    """One whole raw registry row per npi (the most recently updated one)."""
    return dedup.latest_per_key(src.registry(spark, folder)).select(*REGISTRY_COLUMNS)


def merged_snapshot(registry: DataFrame) -> DataFrame:
    """Weekly files merged into the monthly file: per npi the latest updated row."""
    return dedup.latest_per_key(registry).select(*registry.columns)


def registry_weekly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The merged snapshot, written as a table of its own and read back.

    The result depends only on the set of rows, not on the order the weekly files are
    applied, so a rerun after a stop writes the same snapshot.
    """
    out = new_output_dir(spark, "registry_snapshot")
    sinks.write_parquet(merged_snapshot(src.registry(spark, folder)), out)
    return spark.read.parquet(out)


def registry_bucketed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current row per npi, kept by applying one release after another to a bucketed table.

    Every release costs the buckets its npis lie in, not the whole table.
    """
    registry = src.registry(spark, folder)
    table = current_table(spark, new_output_dir(spark, "registry_bucketed"))
    releases = [r[0] for r in registry.select("source_file").distinct().orderBy("source_file").collect()]
    for version, release in enumerate(releases):
        apply_release(table, registry.where(F.col("source_file").eqNullSafe(F.lit(release))), version)
    return table.read()


def registry_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each npi touched by weekly files as new, changed or unchanged.

    The full file is the release with the smallest file name (one scalar aggregate). A weekly npi is unchanged
    when some full-file row equals its latest weekly row in every column but the update
    date and file name. The full file is cut to the weekly npis first. Rows are compared through an exact text key of their columns,
    joined on (npi, key), so no npi's rows are gathered in one place.
    """
    reg = src.registry(spark, folder)
    full_file = reg.agg(F.min("source_file")).first()[0]
    tagged = reg.withColumn("_is_full", F.col("source_file") == F.lit(full_file))
    compared = [c for c in REGISTRY_COLUMNS if c not in ("last_update", "source_file")]
    key = F.to_json(F.struct(*[F.col(c) for c in compared]))
    weekly = tagged.where(~F.col("_is_full")).drop("_is_full")
    latest = dedup.latest_per_key(weekly).select("npi", key.alias("_key"))
    counts = weekly.groupBy("npi").agg(F.count(F.lit(1)).alias("weekly_rows"))
    full = tagged.where(F.col("_is_full")).join(counts.select("npi"), "npi", "left_semi")
    full_npis = full.select(F.col("npi").alias("_fn")).distinct()
    full_keys = full.select(F.col("npi").alias("_kn"), key.alias("_fk")).distinct()
    joined = (latest.join(counts, "npi")
              .join(full_npis, F.col("npi") == F.col("_fn"), "left")
              .join(full_keys, (F.col("npi") == F.col("_kn")) & (F.col("_key") == F.col("_fk")),
                    "left"))
    status = (F.when(F.col("_fn").isNull(), F.lit("new"))
              .when(F.col("_kn").isNotNull(), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return joined.select("npi", status.alias("status"), F.col("weekly_rows").cast("long"))


def provider_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each provider's identity across releases, with its dates."""
    return b.provider_versions(src.registry(spark, folder))


def duplicate_npi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Npis on two or more registry rows: rows, distinct rows and their release files.

    Rows are first grouped by all columns (a shuffle spread over whole rows), so an npi
    with very many rows arrives at its final group already collapsed.
    """
    reg = src.registry(spark, folder)
    distinct_rows = reg.groupBy(*reg.columns).agg(F.count(F.lit(1)).alias("_n"))
    files = reg.select("npi", "source_file").distinct()
    per_npi = distinct_rows.groupBy("npi").agg(F.sum("_n").cast("long").alias("row_count"),
                                               F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    file_lists = files.groupBy("npi").agg(
        F.array_join(F.array_sort(F.collect_list("source_file")), LIST_SEPARATOR)
        .alias("source_files"))
    return (per_npi.where(F.col("row_count") >= 2).join(file_lists, "npi")
            .select("npi", "row_count", "distinct_rows", "source_files"))


def _check_flags(reg: DataFrame) -> dict[str, F.Column]:
    slots = [i for i in range(1, SLOT_COUNT + 1) if f"code_{i}" in reg.columns]
    flagged = [F.when((F.col(f"switch_{i}") == "Y") & F.col(f"code_{i}").isNotNull(), 1)
               .otherwise(0) for i in slots]
    n_primary = sum(flagged[1:], flagged[0])
    any_code = F.greatest(*[F.col(f"code_{i}").isNotNull() for i in slots])
    orphan_switch = F.greatest(*[F.col(f"switch_{i}").isNotNull() & F.col(f"code_{i}").isNull()
                                 for i in slots])
    et = F.col("entity_type")
    return {
        "npi_format": ~is_ten_digits("npi"),
        "npi_check_digit": is_ten_digits("npi") & ~npi_check_digit_ok("npi"),
        "entity_type_other": et.isNotNull() & ~et.isin("", "1", "2"),
        "zip_unusable": ~F.coalesce(postal_prefix("zip").rlike(r"^[0-9]{5}$"), F.lit(False)),
        "no_primary": any_code & (n_primary == 0),
        "many_primary": n_primary >= 2,
        "switch_without_code": orphan_switch,
        "tin_present": tin_status("ein") == TIN_PRESENT,
        "name_missing": ((et == "1") & F.col("last_name").isNull())
        | ((et == "2") & F.col("org_name").isNull()),
    }


def registry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows failing each validity check, all checks listed, in one pass."""
    reg = src.registry(spark, folder)
    checks = _check_flags(reg)
    counts = reg.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                       for n, c in checks.items()])
    entries = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long")
                                 .alias("failing_rows")) for n in checks])
    return counts.select(F.inline(entries))


def quarantine_reason(reg: DataFrame) -> F.Column:
    """First failing reason among npi_format, npi_check_digit, entity_type_other; else NULL."""
    checks = _check_flags(reg)
    expr = None
    for name in ("npi_format", "npi_check_digit", "entity_type_other"):
        cond = F.coalesce(checks[name], F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def registry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the registry into accepted rows and a quarantine with reasons; both written.

    Returns the quarantined rows: npi, source_file, reason.
    """
    reg = src.registry(spark, folder)
    marked = reg.withColumn("reason", quarantine_reason(reg))
    out = new_output_dir(spark, "registry_quarantine")
    sinks.write_parquet(marked.where(F.col("reason").isNull()).drop("reason"), f"{out}/accepted")
    sinks.write_parquet(marked.where(F.col("reason").isNotNull()), f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined").select("npi", "source_file", "reason")


def taxonomy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per npi: specialty codes in slot order with primaries starred, distinct count."""
    return rollups.taxonomy_rollup(bridge_npi_taxonomy(spark, folder))


def taxonomy_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialty code: providers holding it, providers holding it as primary, rows.

    Grouped by (code, npi) first and then by code, so three counts need no distinct
    aggregation rewrite and a very common code is combined map-side.
    """
    bridge = bridge_npi_taxonomy(spark, folder)
    per_npi = bridge.groupBy("taxonomy_code", "npi").agg(
        F.max(F.col("is_primary").cast("int")).alias("p"), F.count(F.lit(1)).alias("n"))
    return per_npi.groupBy("taxonomy_code").agg(
        F.count(F.lit(1)).cast("long").alias("provider_count"),
        F.sum("p").cast("long").alias("primary_providers"),
        F.sum("n").cast("long").alias("slot_rows"))


def taxonomy_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Specialty codes holding at least `share` of all taxonomy slot rows.

    Counts are exact (a map-side combined count per code, whose shuffle is bounded by
    the number of distinct codes), which is within any error allowance.
    """
    bridge = bridge_npi_taxonomy(spark, folder)
    counts = bridge.groupBy("taxonomy_code").agg(F.count(F.lit(1)).alias("est_rows"))
    total = bridge.count()
    return (counts.where(F.col("est_rows") >= F.lit(share * total))
            .select("taxonomy_code", F.col("est_rows").cast("long")))


def approx_providers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct npis per state (HyperLogLog++, 0.5% standard error)."""
    reg = src.registry(spark, folder)
    return reg.groupBy("state").agg(
        F.approx_count_distinct("npi", rsd=0.005).cast("long").alias("approx_providers"))


def state_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current providers by state and type, with state subtotals and a grand total."""
    snap = merged_snapshot(src.registry(spark, folder)).select(
        "state", type_label("entity_type").alias("type_label"))
    rolled = snap.rollup("state", "type_label").agg(
        F.count(F.lit(1)).cast("long").alias("provider_count"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("state"))
             .otherwise(F.lit("total")))
    return rolled.select("state", "type_label", level.alias("level"), "provider_count")


def parent_links(dims: DataFrame) -> DataFrame:
    """Subpart organizations resolved to a parent through the parent's legal name.

    Per subpart (entity type '2', is_subpart 'Y'): candidates = other organizations
    whose normalized name equals the normalized parent name (non-empty), and
    parent_npi = the smallest of them. Organizations are reduced to one row per name
    (count and two smallest ids) before the join, so a common name never fans out.
    """
    orgs = dims.where(F.col("entity_type") == "2").select(
        "npi", "org_name", "parent_lbn", "is_subpart",
        normalize_name("org_name").alias("_own"), normalize_name("parent_lbn").alias("_pn"))
    named = orgs.where(F.col("_own") != "").select("_own", "npi")
    w = Window.partitionBy("_own").orderBy("npi")
    # The rank limit keeps two rows per name and task before the shuffle.
    smallest = (named.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
                .groupBy("_own").agg(F.min("npi").alias("_m1"),
                                     F.min(F.when(F.col("_r") == 2, F.col("npi"))).alias("_m2")))
    names = (named.groupBy("_own").agg(F.count(F.lit(1)).alias("_cnt")).join(smallest, "_own"))
    subs = orgs.where(F.col("is_subpart") == "Y")
    joined = subs.join(names.withColumnRenamed("_own", "_name"),
                       (F.col("_pn") == F.col("_name")) & (F.col("_pn") != ""), "left")
    self_match = F.coalesce(F.col("_own") == F.col("_pn"), F.lit(False)) & F.col("_name").isNotNull()
    cnt = F.coalesce(F.col("_cnt"), F.lit(0)) - F.when(self_match, 1).otherwise(0)
    parent = F.when(self_match & (F.col("_m1") == F.col("npi")), F.col("_m2")).otherwise(F.col("_m1"))
    return joined.select("npi", "parent_lbn", cnt.cast("long").alias("candidates"),
                         F.when(cnt > 0, parent).alias("parent_npi"))


def subpart_parent_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Organization subparts resolved to a parent organization id by legal name."""
    return parent_links(dim_npi(spark, folder))


def top_parents(dims: DataFrame) -> DataFrame:
    """Organizations with a parent, followed up to the top one: npi, root_npi, depth."""
    links = parent_links(dims).where(F.col("parent_npi").isNotNull())
    roots = graph.follow_to_root(links, "npi", "parent_npi")
    return roots.select(F.col("node").alias("npi"), F.col("root").alias("root_npi"),
                        F.col("depth").cast("long"))


def parent_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization with a parent, followed up to its top parent; cycles give NULL."""
    return top_parents(b.dim_npi(merged_snapshot(src.registry(spark, folder)), assume_unique=True))


def name_clusters(snapshot: DataFrame, threshold: float = 88.0) -> DataFrame:
    """Organizations of one postal prefix with similar names, joined transitively.

    Nodes are organizations with a non-empty normalized name. Names that are identical
    after token sorting are collapsed onto their smallest npi first (they score 100),
    so a postal area full of repeats does not produce their pairs; the remaining
    distinct names are paired by the exact prefix-filtered similarity join and joined
    into connected components. Returns npi, cluster_id (smallest npi of the cluster),
    cluster_size.
    """
    orgs = snapshot.where(F.col("entity_type") == "2").select(
        "npi", postal_prefix("zip").alias("zip5"),
        token_sorted_name("org_name").alias("name"))
    nodes = orgs.where(F.col("name") != "")
    reps = nodes.groupBy("zip5", "name").agg(F.min("npi").alias("rep"))
    shared_dir(snapshot.sparkSession)
    reps = reps.checkpoint(eager=True)
    members = nodes.join(reps, ["zip5", "name"]).select("npi", "rep")
    pairs = simjoin.similar_pairs(reps.select(F.col("rep").alias("id"),
                                              F.col("zip5").alias("block"), "name"), threshold)
    comps = graph.connected_components(pairs.select(F.col("id_a").alias("src"),
                                                    F.col("id_b").alias("dst")))
    labelled = (members.join(comps.select(F.col("node").alias("rep"), "component"), "rep", "left")
                .select("npi", F.coalesce("component", "rep").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("npi", "cluster_id", "cluster_size")


def org_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Likely duplicate organizations: same postal prefix, similar names, transitively."""
    return name_clusters(merged_snapshot(src.registry(spark, folder)))


def replacement_npi_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each replaced npi, followed to the npi that finally stands for it; cycles give NULL."""
    snapshot = merged_snapshot(src.registry(spark, folder))
    links = snapshot.select("npi", F.nullif(F.trim("replacement_npi"), F.lit("")).alias("next"))
    ends = graph.follow_to_root(links, "npi", "next")
    known = snapshot.select(F.col("npi").alias("root"), F.lit(True).alias("known"))
    return ends.join(known, "root", "left").select(
        F.col("node").alias("npi"), F.col("root").alias("final_npi"), F.col("depth").alias("steps"),
        F.when(F.col("root").isNotNull(), F.coalesce("known", F.lit(False))).alias("in_registry"))
