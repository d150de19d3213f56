"""Published masters that can be compared without reading what is the same in both.

A published master lies in partitions by a hash of the npi, next to a tree of digests: one for
every partition and one for each of its leaves, made from the digests of their rows. Comparing
two builds reads the trees first. Partitions with equal digests aren't read at all, and of the
others only rows of differing leaves are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.plans import build as b
from provmaster.plans.sources import load
from provmaster.schemas import LIST_SEPARATOR, MASTER_COLUMNS
from provmaster.session import new_output_dir

PARTITIONS, LEAVES = 64, 64


def _leaf() -> F.Column:
    return F.pmod(F.xxhash64("npi"), F.lit(PARTITIONS * LEAVES)).cast("int")


def publish_master(master: DataFrame, folder: str) -> None:
    """Write a master and its tree of digests under `folder`, replacing an earlier one there."""
    spark = master.sparkSession
    rows = master.select(*MASTER_COLUMNS, (_leaf() % PARTITIONS).alias("part"))
    (rows.repartition("part").write.mode("overwrite").partitionBy("part")
     .parquet(f"{folder}/provider_master"))
    digest = F.md5(F.to_json(F.struct(*MASTER_COLUMNS)))
    halves = [F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)]
    leaves = (spark.read.parquet(f"{folder}/provider_master").groupBy("part", _leaf().alias("leaf"))
              .agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(h).alias(f"d{i}") for i, h in enumerate(halves)]))
    leaves.coalesce(1).write.mode("overwrite").parquet(f"{folder}/digests")


def published_master(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/provider_master").select(*MASTER_COLUMNS)


def compare_builds(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Providers whose row differs between two published masters, given by their folders.

    Returns npi, change ('added', 'removed' or 'changed') and changed_columns, the names of the
    differing columns in the master's order. NULL equals NULL, but not ''.
    """
    trees = [spark.read.parquet(f"{folder}/digests") for folder in (earlier, later)]
    own = ["part", "leaf", "n", "d0", "d1"]
    # At most one row per leaf and build.
    differing = trees[0].select(own).exceptAll(trees[1].select(own)).union(
        trees[1].select(own).exceptAll(trees[0].select(own))).select("part", "leaf").distinct()
    leaves = differing.collect()
    parts = sorted({r["part"] for r in leaves})

    def opened(folder: str) -> DataFrame:
        rows = spark.read.parquet(f"{folder}/provider_master").where(F.col("part").isin(parts))
        return rows.join(F.broadcast(differing.select(F.col("leaf").alias("_leaf"))),
                         _leaf() == F.col("_leaf"), "left_semi").select("npi", F.struct(*MASTER_COLUMNS).alias("row"))

    both = opened(earlier).withColumnRenamed("row", "old").join(
        opened(later).withColumnRenamed("row", "new"), "npi", "full")
    changed = F.concat_ws(LIST_SEPARATOR, *[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in MASTER_COLUMNS])
    kind = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (both.select("npi", kind.alias("change"), changed.alias("changed_columns"))
            .where("changed_columns <> ''")
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise("")))


def build_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the weekly releases changed in the master built from the monthly full release.

    Publishes the master of the full release (the smallest release name) alone and that of all
    releases merged, and compares them.
    """
    s = load(spark, folder)
    full_release = s.registry.agg(F.min("source_file")).first()[0]
    out = new_output_dir(spark, "build_diff")
    for name, registry in (("earlier", s.registry.where(F.col("source_file") == F.lit(full_release))),
                           ("later", s.registry)):
        built = b.build_tables(b.current_registry(registry), s.enrollments, s.reassignments,
                               s.facilities, assume_unique=True)
        publish_master(built["provider_master"], f"{out}/{name}")
    return compare_builds(spark, f"{out}/earlier", f"{out}/later")
