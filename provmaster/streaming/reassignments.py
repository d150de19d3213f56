"""Reassignment edges processed as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from provmaster.operators.lookup import two_role_lookup
from provmaster.operators.rollups import inbound_rollup
from provmaster.schemas import REASSIGNMENT_HEADERS, REASSIGNMENT_KEYS
from provmaster.sources.bucketed import BucketedTable
from provmaster.sources.tables import canonical
from provmaster.streaming import BATCH_BYTES

MEMBER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ("bill_npi", "ind_npi")])
RAW_EDGE_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True)
                                for h in REASSIGNMENT_HEADERS.values()])


def _members(spark: SparkSession, table_root: str) -> BucketedTable:
    # Both ids choose the bucket, so a very large organization's members lie in all of them.
    return BucketedTable(spark, table_root, MEMBER_SCHEMA, ["bill_npi", "ind_npi"])


def start_inbound(spark: SparkSession, source_dir: str, enrollments: DataFrame,
                  table_root: str, checkpoint_dir: str, bytes_per_trigger: int = BATCH_BYTES,
                  available_now: bool = True) -> StreamingQuery:
    """Keep each organization's members while edge files arrive in any order.

    Each arriving edge is resolved against the static enrollment table in both roles (a
    stream-static join). Members are kept as distinct pairs, so a repeated edge adds nothing.
    """
    raw = (spark.readStream.schema(RAW_EDGE_SCHEMA)
           .option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir))
    edges = canonical(raw, REASSIGNMENT_HEADERS, REASSIGNMENT_KEYS)
    pairs = (two_role_lookup(edges, enrollments).select("bill_npi", "ind_npi")
             .where("bill_npi is not null and ind_npi is not null"))
    table = _members(spark, table_root)
    writer = (pairs.writeStream.foreachBatch(
                  lambda batch, epoch: table.upsert(batch.distinct(), epoch,
                                                    lambda old, new: old.unionByName(new).distinct()))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def inbound(spark: SparkSession, table_root: str) -> DataFrame:
    """The inbound lists as last committed: bill_npi, from_npis, in_count."""
    return inbound_rollup(_members(spark, table_root).read())
