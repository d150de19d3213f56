"""Jobs over the registry's history: what held on a day, and what held at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.operators.intervals import in_force, overlapping_pairs
from provmaster.plans.build import provider_versions
from provmaster.sources import tables as src


def reviewed_identities(reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct link reviews with the organization's identity on the day of the review.

    Only the reviewed npis' histories are built. `outdated` tells whether the identity has
    changed since; reviews without a readable date, older than the npi's first version or of an
    unknown npi keep their row with NULLs.
    """
    reviews = reviews.select("ccn", "npi", "decision", "reviewed_on").distinct()
    versions = provider_versions(registry.join(reviews.select("npi").distinct(), "npi", "left_semi"))
    dated = reviews.withColumn("_day", F.try_to_date("reviewed_on", "yyyy-MM-dd"))
    held = in_force(dated, versions.select("npi", "version", "org_name", "addr1", "city", "zip5",
                                           "valid_from", "is_current"), ["npi"], "_day", "valid_from")
    return held.select(*reviews.columns, F.col("in_force.version").cast("long").alias("version"),
                       *[f"in_force.{c}" for c in ("org_name", "addr1", "city", "zip5")],
                       (~F.col("in_force.is_current")).alias("outdated"))


def reviews_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each link review with what the registry said about the organization on that day."""
    return reviewed_identities(src.read_table(spark, folder, "link_reviews"), src.registry(spark, folder))


def colocated_versions(registry: DataFrame) -> DataFrame:
    """Pairs of different npis registered at one address at the same time.

    Addresses are equal if the street line, apart from case and white space, and the postal
    prefix are; blank ones never are. One row per pair of versions, with the time they share
    (NULL: since ever, or until now). A crowded address gives all its pairs.
    """
    street = F.trim(F.regexp_replace(F.upper("addr1"), r"\s+", " "))
    placed = provider_versions(registry).select(
        "npi", F.col("version").cast("long").alias("version"), "valid_from", "valid_to",
        street.alias("street"), "zip5").where("street <> '' and zip5 <> ''")
    pairs = overlapping_pairs(placed, ["street", "zip5"], "npi", "valid_from", "valid_to")
    return pairs.select(
        F.col("a.npi").alias("npi_a"), F.col("a.version").alias("version_a"),
        F.col("b.npi").alias("npi_b"), F.col("b.version").alias("version_b"),
        F.greatest("a.valid_from", "b.valid_from").alias("shared_from"),
        F.least("a.valid_to", "b.valid_to").alias("shared_to"))
