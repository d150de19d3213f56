"""Distinct providers over any span of releases, from small stored summaries.

A release is read once, when it is added: each of its states gets a sketch of the provider ids
seen there. Sketches of several releases merge into one of all their ids, so every later
question about a span is answered without reading a release again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.session import new_output_dir
from provmaster.sources import tables as src

SKETCH_BITS = 16  # 65,536 registers: a standard error of 0.4 percent


def add_releases(rows: DataFrame, folder: str) -> None:
    """Store the summaries of the releases in `rows`; a release added before is replaced."""
    (rows.groupBy("source_file", "state")
     .agg(F.hll_sketch_agg("npi", F.lit(SKETCH_BITS)).alias("providers"))
     .withColumn("release", F.col("source_file")).repartition("release")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("release").parquet(folder))


def providers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct providers per state for every span between two stored releases.

    Returns first_file, last_file, state (NULL a value of its own) and approx_providers.
    """
    stored = spark.read.parquet(folder).select("source_file", "state", "providers")
    files = stored.select("source_file").distinct()
    spans = (files.select(F.col("source_file").alias("first_file"))
             .join(files.select(F.col("source_file").alias("last_file")), F.expr("first_file <= last_file")))
    inside = F.col("source_file").between(F.col("first_file"), F.col("last_file"))
    return (stored.join(F.broadcast(spans), inside).groupBy("first_file", "last_file", "state")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("providers")).alias("approx_providers")))


def provider_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers per state over every span of the registry's releases, estimated."""
    out = new_output_dir(spark, "provider_sketches")
    add_releases(src.registry(spark, folder), out)
    return providers_by_span(spark, out)
