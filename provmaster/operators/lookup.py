"""Resolving reassignment edges through the enrollment table in two roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def two_role_lookup(reassignments: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Each raw edge looked up as individual and as billing organization; repeats kept.

    Two left equi-joins on the enrollment id: an unmatched role yields NULLs, a repeated
    enrollment id yields one row per match, NULL ids match nothing. The billing side is
    skewed (a few organizations receive a large share of all edges); adaptive execution
    splits the skewed join partitions at run time.
    """
    ids = enrollments.where(F.col("enrollment_id").isNotNull())
    ind = ids.select(F.col("enrollment_id").alias("_ind_id"), F.col("npi").alias("ind_npi"),
                     F.col("first_name").alias("ind_first_name"),
                     F.col("last_name").alias("ind_last_name"))
    bill = ids.select(F.col("enrollment_id").alias("_bill_id"), F.col("npi").alias("bill_npi"),
                      F.col("org_name").alias("bill_org_name"))
    edges = reassignments.select("reasgn_enrollment_id", "rcv_enrollment_id")
    joined = (edges
              .join(ind, edges["reasgn_enrollment_id"] == ind["_ind_id"], "left")
              .join(bill, edges["rcv_enrollment_id"] == bill["_bill_id"], "left"))
    return joined.select("reasgn_enrollment_id", "rcv_enrollment_id", "ind_npi",
                         "ind_first_name", "ind_last_name", "bill_npi", "bill_org_name")
