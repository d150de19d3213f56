"""Everyday questions asked of the published master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.plans.master import bridge_ccn_npi, dim_npi, provider_master


def orgs_by_state_of(master: DataFrame) -> DataFrame:
    """Organizations per state as given (NULL one group), largest first."""
    return (master.where(F.col("entity_type") == "2").groupBy("state")
            .agg(F.count(F.lit(1)).alias("org_count"))
            .orderBy(F.col("org_count").desc(), F.col("state").asc_nulls_first()))


def by_primary_taxonomy_of(master: DataFrame, code: str) -> DataFrame:
    """Providers whose primary specialty equals `code` exactly."""
    return (master.where(F.col("primary_taxonomy") == F.lit(code))
            .select("npi", "org_name", "city", "state"))


def linked_providers_of(master: DataFrame) -> DataFrame:
    """Providers linked to at least one facility, with the linked ids and scores."""
    return (master.where(F.col("linked_ccns") != "")
            .select("npi", "org_name", "linked_ccns", "ccn_match_scores"))


def high_confidence_links_of(bridge: DataFrame, min_score: float = 95.0) -> DataFrame:
    """Facility links scoring `min_score` or more."""
    return bridge.where(F.col("match_score") >= F.lit(float(min_score)))


def active_providers_of(master: DataFrame) -> DataFrame:
    """Rows of active providers: entity type exactly '1' or '2'."""
    return master.where(F.col("entity_type").isin("1", "2"))


def orgs_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations per state in the master, largest first."""
    return orgs_by_state_of(provider_master(spark, folder))


def most_common_primary(master: DataFrame) -> str | None:
    """The most frequent primary specialty code (ties to the smallest code)."""
    top = (master.where(F.col("primary_taxonomy").isNotNull()).groupBy("primary_taxonomy")
           .agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("primary_taxonomy")
                               .alias("code"))).alias("top")))
    row = top.first()
    return row["top"]["code"] if row and row["top"] else None


def by_primary_taxonomy(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """Providers whose primary specialty equals a given code.

    Without a code, the most common primary specialty of the build is listed.
    """
    m = provider_master(spark, folder)
    if code is None:
        code = most_common_primary(dim_npi(spark, folder))
    return by_primary_taxonomy_of(m, code)


def linked_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Providers linked to at least one facility."""
    return linked_providers_of(provider_master(spark, folder))


def high_confidence_links(spark: SparkSession, folder: str) -> DataFrame:
    """Facility links scoring 95 or more."""
    return high_confidence_links_of(bridge_ccn_npi(spark, folder))


def active_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The master without deactivated ids (blank or unknown entity type)."""
    return active_providers_of(provider_master(spark, folder))
