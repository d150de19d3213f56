"""The seven tables of the provider master build and the end-to-end build.

Every builder is a pure DataFrame -> DataFrame function; nothing is collected to the
driver. `build` reads the four sources, publishes each table, and reads the published
files back for the next stage, which cuts lineage and lets a rerun replace every output
whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provmaster.functions.codes import primary_taxonomy, tin_status, type_label
from provmaster.functions.text import full_name, postal_prefix
from provmaster.operators import dedup, linkage, rollups
from provmaster.operators.lookup import two_role_lookup
from provmaster.operators.unpivot import unpivot_slots
from provmaster.schemas import (
    DEFAULT_LINK_THRESHOLD, DIM_CCN_COLUMNS, DIM_NPI_COLUMNS, MASTER_COLUMNS,
    REL_REASSIGNMENT_COLUMNS, SLOT_COUNT,
)
from provmaster.session import new_output_dir
from provmaster.sources import sinks
from provmaster.sources import tables as src


def standardize_registry(registry: DataFrame, slot_count: int = SLOT_COUNT) -> DataFrame:
    """The dim_npi columns derived from each registry row on its own (no row is dropped).

    Columns that rank an npi's rows are kept where given.
    """
    cols = registry.columns

    def passthrough(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    return registry.select(
        F.col("npi"),
        passthrough("entity_type").alias("entity_type"),
        type_label(passthrough("entity_type")).alias("type_label"),
        passthrough("org_name").alias("org_name"),
        full_name(passthrough("first_name"), passthrough("last_name")).alias("individual_name"),
        *[passthrough(c).alias(c) for c in
          ("is_sole_prop", "is_subpart", "parent_lbn", "addr1", "city", "state", "zip")],
        postal_prefix(passthrough("zip")).alias("zip5"),
        primary_taxonomy(cols, slot_count).alias("primary_taxonomy"),
        tin_status(passthrough("ein")).alias("tin_status"),
        *[c for c in dedup.RECENCY if c in cols],
    )


def current_registry(registry: DataFrame) -> DataFrame:
    """The merged snapshot: per npi the row with the latest update, then latest file."""
    return dedup.latest_per_key(registry, "npi")


def dim_npi(registry: DataFrame, assume_unique: bool = False,
            slot_count: int = SLOT_COUNT) -> DataFrame:
    """Provider identity dimension, one row per npi.

    Of an npi's several rows the most recently updated one is kept (all values from that
    row). Rows are reduced to the columns of the dimension before they are shuffled.
    `assume_unique` trusts the source to hold one row per npi and keeps every row, skipping
    the shuffle.
    """
    if assume_unique:
        return standardize_registry(registry, slot_count).select(*DIM_NPI_COLUMNS)
    rows = standardize_registry(dedup.with_recency(registry), slot_count)
    return dedup.newest_per_key(rows).select(*DIM_NPI_COLUMNS)


def provider_versions(registry: DataFrame, slot_count: int = SLOT_COUNT) -> DataFrame:
    """Each npi's successive identities over all releases, with the dates they held.

    Every update date of an npi gives one state: the row of the greatest release name with
    that date; missing and unreadable dates together are one state before all others.
    Successive equal states are one version. Adds to the dim_npi columns: version (from 1),
    valid_from, valid_to (NULL for the last) and is_current.
    """
    rows = standardize_registry(dedup.with_recency(registry), slot_count)
    states = (dedup.newest_per_key(rows, ["npi", "_updated"])
              .withColumnRenamed("_updated", "valid_from"))
    by_date = Window.partitionBy("npi").orderBy(F.col("valid_from").asc_nulls_first())
    identity = F.struct(*DIM_NPI_COLUMNS)
    versions = (states.withColumn("_same", identity.eqNullSafe(F.lag(identity).over(by_date)))
                .where(~F.col("_same")))
    return versions.select(
        *DIM_NPI_COLUMNS, F.row_number().over(by_date).alias("version"), "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(by_date).alias("is_current"))


def bridge_npi_taxonomy(registry: DataFrame, slot_count: int = SLOT_COUNT) -> DataFrame:
    """One row per filled taxonomy slot of every registry row, repeated rows included."""
    return unpivot_slots(registry, ("npi",), slot_count)


def rel_reassignment(enrollments: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Reassignment edges resolved to provider ids and names, distinct rows."""
    raw = two_role_lookup(reassignments, enrollments)
    resolved = raw.select(
        "ind_npi",
        full_name("ind_first_name", "ind_last_name").alias("ind_name"),
        "reasgn_enrollment_id", "bill_npi", "bill_org_name", "rcv_enrollment_id",
    )
    return resolved.distinct().select(*REL_REASSIGNMENT_COLUMNS)


def dim_ccn(facilities: DataFrame) -> DataFrame:
    """Facility dimension, one row per ccn preferring the smallest name."""
    rows = dedup.smallest_name_per_key(facilities, "ccn", "name")
    return rows.select(*[postal_prefix("zip").alias("zip5") if c == "zip5" else F.col(c)
                         for c in DIM_CCN_COLUMNS])


def bridge_ccn_npi(dim_ccn_df: DataFrame, dim_npi_df: DataFrame,
                   threshold: float = DEFAULT_LINK_THRESHOLD, method: str = "fuzzy",
                   broadcast_rows: int = linkage.DEFAULT_BROADCAST_ROWS,
                   salt_buckets: int = linkage.DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Facility-to-organization links: fuzzy by default, or exact name equality."""
    if method == "exact":
        return linkage.bridge_ccn_npi_exact(dim_ccn_df, dim_npi_df)
    if method != "fuzzy":
        raise ValueError(f"unknown linking method {method!r}")
    return linkage.bridge_ccn_npi(dim_ccn_df, dim_npi_df, threshold, broadcast_rows,
                                  salt_buckets)


def provider_master(dim_npi_df: DataFrame, bridge_tax: DataFrame, rel: DataFrame,
                    bridge_ccn: DataFrame) -> DataFrame:
    """The 25-column master: the dim_npi row plus four rollups, one row per npi.

    Each rollup is grouped by npi before the left join, so no npi is lost or repeated;
    empty lists become '' and counts 0.
    """
    tax = rollups.taxonomy_rollup(bridge_tax)
    out = rollups.outbound_rollup(rel, skip_blank_npis=True).select(
        F.col("ind_npi").alias("npi"),
        F.col("billing_npis").alias("reassigns_to_billing_npis"),
        F.col("billing_orgs").alias("reassigns_to_billing_orgs"),
        F.col("out_count").alias("reassignment_out_count"))
    inb = rollups.inbound_rollup(rel, skip_blank_npis=True).select(
        F.col("bill_npi").alias("npi"),
        F.col("from_npis").alias("receives_reassignment_from_npis"),
        F.col("in_count").alias("reassignment_in_count"))
    links = rollups.link_rollup(bridge_ccn).drop("link_count")
    master = (dim_npi_df.join(tax, "npi", "left").join(out, "npi", "left")
              .join(inb, "npi", "left").join(links, "npi", "left"))
    text_defaults = ["all_taxonomies", "reassigns_to_billing_npis", "reassigns_to_billing_orgs",
                     "receives_reassignment_from_npis", "linked_ccns", "linked_ccn_names",
                     "ccn_match_scores"]
    count_defaults = ["taxonomy_count", "reassignment_out_count", "reassignment_in_count"]
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_defaults
              else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in count_defaults
              else F.col(c) for c in MASTER_COLUMNS]
    return master.select(*filled)


coverage_report = rollups.coverage_report


def build_tables(registry: DataFrame, enrollments: DataFrame | None,
                 reassignments: DataFrame | None, facilities: DataFrame,
                 threshold: float = DEFAULT_LINK_THRESHOLD, assume_unique: bool = False,
                 method: str = "fuzzy") -> dict[str, DataFrame]:
    """The seven tables as lazy DataFrames.

    Only `dim_npi`, which others build on, is computed at once and kept as a table in the
    shared folder, so that the registry's rows are ranked a single time.
    """
    spark = registry.sparkSession
    d_npi = spark.read.parquet(sinks.write_parquet(dim_npi(registry, assume_unique),
                                                   new_output_dir(spark, "dim_npi")))
    b_tax = bridge_npi_taxonomy(registry)
    if reassignments is None or enrollments is None:
        rel = src.empty_rel_reassignment(spark)
    else:
        rel = rel_reassignment(enrollments, reassignments)
    d_ccn = dim_ccn(facilities)
    b_ccn = bridge_ccn_npi(d_ccn, d_npi, threshold, method)
    master = provider_master(d_npi, b_tax, rel, b_ccn)
    report = coverage_report(d_npi, b_tax, rel, d_ccn, b_ccn)
    return {"dim_npi": d_npi, "bridge_npi_taxonomy": b_tax, "rel_reassignment": rel,
            "dim_ccn": d_ccn, "bridge_ccn_npi": b_ccn, "provider_master": master,
            "coverage_report": report}


def build(spark: SparkSession, registry: DataFrame, enrollments: DataFrame | None,
          reassignments: DataFrame | None, facilities: DataFrame, out_dir: str,
          formats: Iterable[str] = ("parquet",), threshold: float = DEFAULT_LINK_THRESHOLD,
          assume_unique: bool = False, sort_bridge: bool = False,
          method: str = "fuzzy") -> dict[str, DataFrame]:
    """Build and publish the seven tables under `out_dir`; return them.

    Each table is written (overwriting earlier output) and then read back from the
    written Parquet, so later stages start from files instead of recomputing lineage.
    The taxonomy bridge is globally sorted by (npi, slot) when `sort_bridge` is set.
    The returned report is computed from the published tables, in metric order.
    """
    formats = tuple(formats)
    stage_formats = formats if "parquet" in formats else formats + ("parquet",)

    def publish(df: DataFrame, name: str) -> DataFrame:
        written = sinks.write_table(df, out_dir, name, stage_formats)
        return spark.read.parquet(written["parquet"])

    d_npi = publish(dim_npi(registry, assume_unique), "dim_npi")
    bridge = bridge_npi_taxonomy(registry)
    if sort_bridge:
        bridge = bridge.orderBy("npi", "slot")
    b_tax = publish(bridge, "bridge_npi_taxonomy")
    if reassignments is None or enrollments is None:
        rel_df = src.empty_rel_reassignment(spark)
    else:
        rel_df = rel_reassignment(enrollments, reassignments)
    rel = publish(rel_df, "rel_reassignment")
    d_ccn = publish(dim_ccn(facilities), "dim_ccn")
    b_ccn = publish(bridge_ccn_npi(d_ccn, d_npi, threshold, method), "bridge_ccn_npi")
    master = publish(provider_master(d_npi, b_tax, rel, b_ccn), "provider_master")
    report = coverage_report(d_npi, b_tax, rel, d_ccn, b_ccn)
    publish(report.coalesce(1), "coverage_report")
    return {"dim_npi": d_npi, "bridge_npi_taxonomy": b_tax, "rel_reassignment": rel,
            "dim_ccn": d_ccn, "bridge_ccn_npi": b_ccn, "provider_master": master,
            "coverage_report": report}
