"""Jobs that expose one standardization rule each over the whole source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.functions.codes import primary_taxonomy, tin_status as tin_status_of, type_label
from provmaster.functions.text import full_name as full_name_of
from provmaster.functions.text import normalize_name, postal_prefix
from provmaster.operators import linkage
from provmaster.plans.master import dim_npi
from provmaster.schemas import SLOT_COUNT
from provmaster.sources import tables as src


def entity_type_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct entity type as given (NULL and '' distinct), its label and row count."""
    reg = src.registry(spark, folder)
    return (reg.groupBy("entity_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("entity_type", type_label("entity_type").alias("type_label"), "rows"))


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Display names of person rows (entity type '1'), repeats kept; never NULL."""
    reg = src.registry(spark, folder)
    return (reg.where(F.col("entity_type") == "1")
            .select("npi", "first_name", "last_name",
                    full_name_of("first_name", "last_name").alias("individual_name")))


def postal_code_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw postal code of the registry and facilities with its prefix."""
    zips = (src.registry(spark, folder).select("zip")
            .unionByName(src.facilities(spark, folder).select("zip")).distinct())
    return zips.select("zip", postal_prefix("zip").alias("zip5"))


def tin_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tax-id value's status and row count; the id is never transformed."""
    reg = src.registry(spark, folder)
    return (reg.groupBy("ein").agg(F.count(F.lit(1)).alias("rows"))
            .select("ein", tin_status_of("ein").alias("tin_status"), "rows"))


def primary_taxonomy_pick(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry row's primary specialty code, picked from its slots."""
    reg = src.registry(spark, folder)
    return reg.select("npi", "source_file",
                      primary_taxonomy(reg.columns, SLOT_COUNT).alias("primary_taxonomy"))


def name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct organization, parent or facility name with its match form."""
    reg = src.registry(spark, folder)
    names = (reg.select(F.col("org_name").alias("raw_name"))
             .unionByName(reg.select(F.col("parent_lbn").alias("raw_name")))
             .unionByName(src.facilities(spark, folder).select(F.col("name").alias("raw_name")))
             .where(F.col("raw_name").isNotNull()).distinct())
    return names.select("raw_name", normalize_name("raw_name").alias("match_name"))


def organization_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations eligible for facility matching with their token-sorted names."""
    return linkage.organization_candidates(dim_npi(spark, folder))
