"""Contiguous shards of nearly equal byte size, by global prefix sums.

Documents are put in id order across partitions; per-partition totals, added up in order,
give each partition's starting byte, and a running sum inside the partition gives each
document's. A document belongs to the shard in which its middle byte falls, so a shard's
size misses the equal target by no more than the document at each of its two cuts.

Only ids, sizes and checksums move; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.llm.corpus import written


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to one of `shards` contiguous shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one for a separator), text_crc32
    (unsigned; 0 for an empty or null text), shard (from 0) and slot (the document's place
    in its shard, gapless from 0). Rows without an id come first. Rows repeating an id are
    kept, smaller sizes and checksums first.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    order = ["doc_id", "size", "text_crc32"]
    sized = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    # Written once: the partition numbers must be the same for the totals and the rows.
    placed = written(sized.repartitionByRange(*order)
                     .withColumn("part", F.spark_partition_id()), "sharding")
    in_order = Window.orderBy("part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"),
                                        F.count(F.lit(1)).alias("rows"))
    # One row per partition from here to the join, whatever the number of documents.
    starts = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("*", F.sum("size").over(inside).alias("bytes_to"),
                            F.count(F.lit(1)).over(inside).alias("rows_to"))
    middle = F.expr("2 * (bytes_before + bytes_to) - size")
    ranked = written(
        running.join(F.broadcast(starts), "part")
        .select("doc_id", "size", "text_crc32",
                F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard"),
                (F.col("rows_before") + F.col("rows_to") - 1).alias("place")), "sharding")
    firsts = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    return (ranked.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first")).alias("slot")))
