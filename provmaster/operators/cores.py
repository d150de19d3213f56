"""How deep each node of a network sits: its core number, by repeated local estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.operators.graph import saved
from provmaster.session import remove_output_dir


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each node's core number and neighbours: node, core, neighbours.

    A node's core number is the greatest k for which it belongs to a set of nodes that each have
    at least k neighbours within the set. Edges have no direction, count once, and don't join a
    node to itself.

    Every node starts with its number of neighbours as an estimate. In each round it takes the
    greatest k for which at least k neighbours are estimated at k or more; estimates only fall,
    and end at the core numbers. Neighbours are counted by estimate first, so a node with very
    many of them sends a few counts to one task and not all its edges. A round's table is
    removed once the next is written.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    both, both_folder = saved(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                              .distinct(), "cores")
    estimates, folder = saved(both.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours"))
                              .select(F.col("a").alias("node"), "neighbours", F.col("neighbours").alias("core"),
                                      F.lit(True).alias("moved")), "cores")
    down = Window.partitionBy("node").orderBy(F.desc("level"))
    while not estimates.where("moved").isEmpty():
        own = estimates.select(F.col("node").alias("a"), F.col("core").alias("own"))
        near = estimates.select(F.col("node").alias("b"), F.col("core").alias("theirs"))
        levels = (both.join(near, "b").join(own, "a")
                  .groupBy(F.col("a").alias("node"), F.least("own", "theirs").alias("level"))
                  .agg(F.count(F.lit(1)).alias("n")))
        reached = (levels.withColumn("n", F.sum("n").over(down))
                   .groupBy("node").agg(F.max(F.least("level", "n")).alias("new")))
        previous = folder
        estimates, folder = saved(estimates.join(reached, "node").select(
            "node", "neighbours", F.col("new").alias("core"), (F.col("new") < F.col("core")).alias("moved")), "cores")
        remove_output_dir(spark, previous)
    remove_output_dir(spark, both_folder)
    return estimates.select("node", "core", "neighbours")
