"""Registry release files processed as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from provmaster.operators.dedup import latest_per_key
from provmaster.schemas import REGISTRY_COLUMNS
from provmaster.sources.bucketed import BucketedTable
from provmaster.streaming import BATCH_BYTES

REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])
ARRIVED_SCHEMA = T.StructType([
    T.StructField("npi", T.StringType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("row_count", T.LongType(), True),
])


def _release_stream(spark: SparkSession, source_dir: str, bytes_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(REGISTRY_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir))


def current_table(spark: SparkSession, table_root: str) -> BucketedTable:
    return BucketedTable(spark, table_root, REGISTRY_SCHEMA, ["npi"])


def apply_release(table: BucketedTable, rows: DataFrame, version: int) -> None:
    """Merge registry rows into the current-row table, rewriting only the buckets they touch.

    Of an npi's old row and its new ones, the one with the latest update date stays, ties going
    to the greatest release name. So late rows never win and repeated ones change nothing.
    """
    table.upsert(latest_per_key(rows.select(*REGISTRY_COLUMNS)), version,
                 lambda old, new: latest_per_key(old.unionByName(new)))


def _started(rows: DataFrame, apply, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_current_rows(spark: SparkSession, source_dir: str, table_root: str,
                       checkpoint_dir: str, bytes_per_trigger: int = BATCH_BYTES,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the current row per npi while release files arrive, in any order.

    The table itself is the only state: each batch is merged into it (`apply_release`).
    """
    table = current_table(spark, table_root)
    return _started(_release_stream(spark, source_dir, bytes_per_trigger),
                    lambda batch, epoch: apply_release(table, batch, epoch), checkpoint_dir, available_now)


def current_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-row table as last committed."""
    return current_table(spark, table_root).read()


def _arrived_table(spark: SparkSession, out_root: str) -> BucketedTable:
    return BucketedTable(spark, out_root, ARRIVED_SCHEMA, ["npi"])


def start_arrival_counts(spark: SparkSession, source_dir: str, out_root: str,
                         checkpoint_dir: str, bytes_per_trigger: int = BATCH_BYTES,
                         available_now: bool = True) -> StreamingQuery:
    """Keep how many rows of each npi every release held, for `arrival_counts`.

    A release may arrive as several files and over several batches.
    """
    table = _arrived_table(spark, out_root)
    key = ["npi", "source_file"]

    def apply(batch: DataFrame, epoch: int) -> None:
        arrived = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
        table.upsert(arrived, epoch, lambda old, new: old.unionByName(new).groupBy(*key).agg(
            F.sum("row_count").alias("row_count")))

    return _started(_release_stream(spark, source_dir, bytes_per_trigger).select(*key),
                    apply, checkpoint_dir, available_now)


def arrival_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Per release: its rows, its distinct npis, and those no release with a smaller name held."""
    arrived = _arrived_table(spark, out_root).read()
    new = (arrived.groupBy("npi").agg(F.min("source_file").alias("source_file"))
           .groupBy("source_file").agg(F.count(F.lit(1)).alias("new_npis")))
    return (arrived.groupBy("source_file")
            .agg(F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("distinct_npis"))
            .join(new, "source_file", "left")
            .select("source_file", "row_count", "distinct_npis",
                    F.coalesce("new_npis", F.lit(0)).cast("long").alias("new_npis")))
