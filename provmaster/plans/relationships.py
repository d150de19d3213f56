"""Jobs over enrollments and reassignment edges: resolution, rollups and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.functions.text import full_name, token_sorted_name
from provmaster.operators import graph, rollups
from provmaster.operators.cores import core_numbers
from provmaster.operators.dedup import distinct_with_counts
from provmaster.operators.linkage import with_name_score
from provmaster.operators.lookup import two_role_lookup as lookup
from provmaster.plans import build as b
from provmaster.plans.master import dim_npi, rel_reassignment
from provmaster.schemas import DEFAULT_LINK_THRESHOLD, LIST_SEPARATOR
from provmaster.session import checkpointed
from provmaster.sources import tables as src


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw reassignment rows (NULL equal to NULL) and how many rows carry each."""
    return distinct_with_counts(src.reassignments(spark, folder),
                                ["reasgn_enrollment_id", "rcv_enrollment_id"])


def two_role_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw edge looked up in the enrollments as individual and as organization."""
    return lookup(src.reassignments(spark, folder), src.enrollments(spark, folder))


def outbound_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per individual npi, the billing organizations it reassigns to."""
    return rollups.outbound_rollup(rel_reassignment(spark, folder))


def inbound_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per billing organization npi, the individuals who reassign to it."""
    return rollups.inbound_rollup(rel_reassignment(spark, folder))


def _resolvable_ids(enrollments: DataFrame) -> DataFrame:
    return (enrollments.where(F.col("enrollment_id").isNotNull() & (F.col("enrollment_id") != ""))
            .select(F.col("enrollment_id").alias("_id")).distinct())


def unresolved_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges with at least one end that resolves to no enrollment."""
    edges = src.reassignments(spark, folder).select(
        "reasgn_enrollment_id", "rcv_enrollment_id").distinct()
    ids = _resolvable_ids(src.enrollments(spark, folder)).withColumn("_hit", F.lit(True))
    ind = ids.select(F.col("_id").alias("_ind"), F.col("_hit").alias("ind_resolved"))
    bill = ids.select(F.col("_id").alias("_bill"), F.col("_hit").alias("bill_resolved"))
    flagged = (edges.join(ind, edges["reasgn_enrollment_id"] == ind["_ind"], "left")
               .join(bill, edges["rcv_enrollment_id"] == bill["_bill"], "left")
               .select("reasgn_enrollment_id", "rcv_enrollment_id",
                       F.coalesce("ind_resolved", F.lit(False)).alias("ind_resolved"),
                       F.coalesce("bill_resolved", F.lit(False)).alias("bill_resolved")))
    return flagged.where(~F.col("ind_resolved") | ~F.col("bill_resolved"))


def enrollment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments whose npi is absent from the registry, per (npi, enrollment id)."""
    enr = src.enrollments(spark, folder)
    known = src.registry(spark, folder).select("npi").distinct()
    orphans = enr.join(known, "npi", "left_anti")
    return distinct_with_counts(orphans, ["npi", "enrollment_id"])


def enrollment_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment ids recorded with more than one npi, with those npis."""
    pairs = (src.enrollments(spark, folder).where(F.col("enrollment_id").isNotNull())
             .select("enrollment_id", "npi").distinct())
    grouped = pairs.groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("npi_count"),
        F.array_join(F.array_sort(F.collect_list("npi")), LIST_SEPARATOR).alias("npis"))
    return grouped.where(F.col("npi_count") >= 2)


def multi_enrollment_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Npis holding two or more distinct enrollment ids, with their states."""
    enr = src.enrollments(spark, folder)
    ids = (enr.where(F.col("enrollment_id").isNotNull()).select("npi", "enrollment_id")
           .distinct().groupBy("npi").agg(F.count(F.lit(1)).cast("long").alias("enrollment_count"))
           .where(F.col("enrollment_count") >= 2))
    states = (enr.where(F.col("state").isNotNull()).select("npi", "state").distinct()
              .groupBy("npi").agg(F.array_sort(F.collect_list("state")).alias("_s")))
    return ids.join(states, "npi", "left").select(
        "npi", "enrollment_count",
        F.array_join(F.coalesce("_s", F.array().cast("array<string>")), LIST_SEPARATOR)
        .alias("states"))


def org_specialty_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per billing organization: members, distinct specialties and the most common one.

    A member's specialty is the primary taxonomy of its current registry row. Members
    are counted per (organization, specialty) first, so a very large organization is
    reduced to one row per specialty before its profile is assembled.
    """
    rel = rel_reassignment(spark, folder)
    members = (rel.where(F.col("bill_npi").isNotNull() & F.col("ind_npi").isNotNull())
               .select("bill_npi", "ind_npi").distinct())
    current = b.dim_npi(src.registry(spark, folder)).select(
        F.col("npi").alias("ind_npi"), F.col("primary_taxonomy").alias("spec"))
    per_spec = (members.join(current, "ind_npi", "left")
                .groupBy("bill_npi", "spec").agg(F.count(F.lit(1)).alias("n")))
    top = F.min(F.when(F.col("spec").isNotNull(), F.struct((-F.col("n")).alias("neg"),
                                                           F.col("spec").alias("spec"))))
    out = per_spec.groupBy("bill_npi").agg(
        F.sum("n").cast("long").alias("members"),
        F.count("spec").cast("long").alias("distinct_specialties"),
        top.alias("_top"))
    return out.select("bill_npi", "members", "distinct_specialties",
                      F.col("_top.spec").alias("top_specialty"))


def reassignment_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of providers along reassignment edges, treated as undirected."""
    rel = rel_reassignment(spark, folder)
    edges = (rel.where(F.col("ind_npi").isNotNull() & F.col("bill_npi").isNotNull())
             .select(F.col("ind_npi").alias("src"), F.col("bill_npi").alias("dst")))
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("npi"), F.col("component").alias("component_id"),
                        F.col("size").alias("component_size"))


def reassignment_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each provider sits in the reassignment network, and its number of neighbours."""
    cores = core_numbers(rel_reassignment(spark, folder), "ind_npi", "bill_npi")
    return cores.select(F.col("node").alias("npi"), "core", "neighbours")


def name_mismatches(enrollments: DataFrame, dims: DataFrame,
                    threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """Distinct enrollment names scoring below `threshold` against the registry's name.

    The enrollment's organization name counts, or without one the person's; the registry's
    is that of the npi's type. Names without any word to compare give no row.
    """
    named = enrollments.select("npi", "enrollment_id", F.coalesce(
        F.nullif("org_name", F.lit("")), full_name("first_name", "last_name")).alias("enrollment_name"))
    registered = dims.select("npi", F.when(F.col("entity_type") == "2", F.col("org_name"))
                             .otherwise(F.col("individual_name")).alias("registry_name"))
    # Most names agree word for word; only the others are scored.
    differing = (named.distinct().withColumn("_e", token_sorted_name("enrollment_name"))
                 .join(registered.withColumn("_r", token_sorted_name("registry_name")), "npi")
                 .where("_e <> '' and _r <> '' and _e <> _r").drop("_e", "_r"))
    scored = checkpointed(with_name_score(differing, "enrollment_name", "registry_name", "name_score"))
    return (scored.where(F.col("name_score") < float(threshold))
            .select("npi", "enrollment_id", "enrollment_name", "registry_name", "name_score"))


def enrollment_identity_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments whose name disagrees with the registry's name for the same npi."""
    return name_mismatches(src.enrollments(spark, folder), dim_npi(spark, folder))
