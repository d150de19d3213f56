"""Facility records linked to organizations as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from provmaster.operators import linkage
from provmaster.operators.dedup import smallest_name_per_key
from provmaster.plans.build import dim_ccn
from provmaster.schemas import (
    BRIDGE_CCN_SCHEMA, DEFAULT_LINK_THRESHOLD, FACILITY_HEADERS, FACILITY_KEYS,
)
from provmaster.sources.bucketed import BucketedTable, replace_keys
from provmaster.sources.tables import canonical
from provmaster.streaming import BATCH_BYTES

RAW_FACILITY_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True)
                                    for h in FACILITY_HEADERS.values()])
FACILITY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FACILITY_HEADERS])


def _links(spark: SparkSession, table_root: str) -> BucketedTable:
    return BucketedTable(spark, f"{table_root}/links", BRIDGE_CCN_SCHEMA, ["ccn"])


def start_linking(spark: SparkSession, source_dir: str, dim_npi: DataFrame, table_root: str,
                  checkpoint_dir: str, threshold: float = DEFAULT_LINK_THRESHOLD,
                  bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Link facility records arriving in any order against a static organization table.

    One table keeps each ccn's preferred row (the smallest name, NULL last, the other columns
    breaking ties), another the links. Every batch links the ccns it touched anew, so a later
    row with a smaller name updates or removes the ccn's link. Pass `dim_npi` from written files
    so each batch reads it instead of recomputing it.
    """
    raw = (spark.readStream.schema(RAW_FACILITY_SCHEMA)
           .option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir))
    facilities = BucketedTable(spark, f"{table_root}/facilities", FACILITY_SCHEMA, ["ccn"])
    links = _links(spark, table_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        facilities.upsert(batch, epoch, lambda old, new: smallest_name_per_key(
            old.unionByName(new.select(*old.columns))))
        touched = batch.select("ccn").distinct()
        found = linkage.bridge_ccn_npi(dim_ccn(facilities.read().join(touched, "ccn", "left_semi")),
                                       dim_npi, threshold)
        # Touched facilities without a link go along as empty rows, to remove an earlier link.
        links.upsert(touched.join(found, "ccn", "left"), epoch, lambda old, new: replace_keys(["ccn"])(
            old, new).where("npi is not null"))

    writer = (canonical(raw, FACILITY_HEADERS, FACILITY_KEYS).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def links(spark: SparkSession, table_root: str) -> DataFrame:
    """The facility links as last committed."""
    return _links(spark, table_root).read()
