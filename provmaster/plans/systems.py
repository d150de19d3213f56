"""Health systems: organizations under one top parent, with their facilities and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.plans.master import tables
from provmaster.plans.registry import top_parents
from provmaster.session import checkpointed


def health_systems(dim_npi: DataFrame, links: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Each system's head, its name, and counts of organizations, facilities and practitioners.

    An organization without a parent heads its own system; those whose parents form a loop
    belong to none. `links` are facility links and `reassignments` resolved edges; a person
    billing for several members counts once in a system. Edges are reduced to distinct people
    before the shuffle by system, so a very large organization sends each of them once.
    """
    orgs = dim_npi.where("entity_type = '2'").select("npi", "org_name")
    tops = top_parents(dim_npi).select("npi", "root_npi", F.lit(True).alias("_has_parent"))
    members = checkpointed(orgs.join(tops, "npi", "left").select(
        "npi", "org_name", F.when(F.col("_has_parent"), F.col("root_npi")).otherwise(F.col("npi"))
        .alias("system_npi")).where("system_npi is not null"))
    systems = members.groupBy("system_npi").agg(
        F.max(F.when(F.col("npi") == F.col("system_npi"), F.col("org_name"))).alias("org_name"),
        F.count(F.lit(1)).alias("organizations"))
    of = members.select("npi", "system_npi")
    facilities = (links.select("npi", "ccn").distinct().join(of, "npi")
                  .groupBy("system_npi").agg(F.count(F.lit(1)).alias("facilities")))
    people = (reassignments.where("ind_npi <> ''").select(F.col("bill_npi").alias("npi"), "ind_npi").distinct()
              .join(of, "npi").select("system_npi", "ind_npi").distinct()
              .groupBy("system_npi").agg(F.count(F.lit(1)).alias("practitioners")))
    return (systems.join(facilities, "system_npi", "left").join(people, "system_npi", "left")
            .fillna(0, ["facilities", "practitioners"])
            .select("system_npi", "org_name", "organizations", "facilities", "practitioners"))


def health_system_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every health system of the current registry with its size."""
    t = tables(spark, folder, current=True)
    return health_systems(t["dim_npi"], t["bridge_ccn_npi"], t["rel_reassignment"])
