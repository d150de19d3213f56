"""Joining outside data to the master: lists without provider ids, and inpatient use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmaster.functions.text import full_name, normalize_name


def _state(name: str) -> Column:
    return F.upper(F.trim(F.coalesce(F.col(name), F.lit(""))))


def ids_by_name(listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Provider ids of people and organizations known only by name and state.

    `listed` has kind ('organization' or 'person'), name and state. Returns a row per distinct
    entry with a usable name: kind, name (normalized), state, candidates (registry ids of that
    kind, name and state, in any release) and npi, which is NULL unless there is exactly one
    candidate. Entries without a state have none.
    """
    entries = (listed.select("kind", normalize_name("name").alias("name"), _state("state").alias("state"))
               .where("name <> ''").distinct())
    is_org = F.col("entity_type") == "2"
    known = (registry.where(F.col("entity_type").isin("1", "2")).select(
        F.when(is_org, "organization").otherwise("person").alias("kind"),
        normalize_name(F.when(is_org, F.col("org_name")).otherwise(full_name("first_name", "last_name"))).alias("name"),
        _state("state").alias("state"), "npi").where("name <> '' and state <> ''").distinct())
    found = known.groupBy("kind", "name", "state").agg(F.count(F.lit(1)).alias("candidates"), F.min("npi").alias("npi"))
    return (entries.join(found, ["kind", "name", "state"], "left").fillna(0, ["candidates"])
            .select("kind", "name", "state", "candidates", F.when(F.col("candidates") == 1, F.col("npi")).alias("npi")))


def inpatient_use(lines: DataFrame, dim_ccn: DataFrame, links: DataFrame) -> DataFrame:
    """Every facility with its linked provider id and its inpatient discharges and payments.

    `lines` has ccn, drg (the kind of stay), discharges and average_payment per discharge; a line
    lacking one of them is left out, repeated lines count. Returns ccn, npi, discharges,
    total_payment, avg_payment (NULL without discharges) and top_drg, the drg with most
    discharges, the smallest of equals. Lines are summed by facility and drg before any join.
    """
    whole = ~F.isnan("discharges") & ~F.isnan("average_payment")
    by_drg = (lines.dropna(subset=["ccn", "drg", "discharges", "average_payment"]).where(whole)
              .groupBy("ccn", "drg").agg(F.sum("discharges").alias("n"),
                                         F.sum(F.col("discharges") * F.col("average_payment")).alias("paid")))
    use = by_drg.groupBy("ccn").agg(F.sum("n").alias("discharges"), F.sum("paid").alias("total_payment"),
                                    F.min(F.struct((-F.col("n")).alias("most"), "drg"))["drg"].alias("top_drg"))
    return (dim_ccn.select("ccn").join(links.select("ccn", "npi"), "ccn", "left").join(use, "ccn", "left")
            .fillna(0.0, ["discharges", "total_payment"])
            .select("ccn", "npi", "discharges", "total_payment",
                    F.when(F.col("discharges") != 0, F.col("total_payment") / F.col("discharges")).alias("avg_payment"),
                    "top_drg"))
