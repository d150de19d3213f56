"""Connected components and pointer chasing over edge tables, as iterated DataFrame jobs.

No graph library and no driver-side traversal: each round is a pair of joins and a
grouped minimum over the edge table, and the round's result is written to the shared
folder so the lineage stays one round deep and a lost executor only repeats the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.session import checkpointed, new_output_dir, remove_output_dir


def saved(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """`df` written to a folder of its own and read back, with that folder."""
    spark = df.sparkSession
    folder = new_output_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected components of an edge table: node, component (smallest node), size.

    Every node starts with the smallest id among itself and its neighbours. Each round, a
    node's smallest neighbouring label is offered to the node and to the node it is
    labelled with, so whole labelled groups join at once instead of one node after the
    other; then each node takes its label's label. Rounds stop when no label changes, and
    grow with the logarithm of the longest chain rather than its length. Labels only
    decrease and stay inside the component, so each node ends with its component's
    smallest id. Hub nodes with very many edges are reduced by the partial (map-side)
    minimum before any shuffle. A round's table is removed once the next is written.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both, both_folder = saved(
        e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    labels, folder = saved(both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("label"), F.lit(True).alias("moved")), "components")
    while not labels.where("moved").isEmpty():
        nearest = (both.join(labels, both["a"] == labels["node"])
                   .groupBy(both["b"].alias("node")).agg(F.min("label").alias("offer")))
        offers = (labels.join(nearest, "node").where("offer < label")
                  .select(F.inline(F.array(F.struct("node", "offer"),
                                           F.struct(F.col("label").alias("node"), "offer"))))
                  .groupBy("node").agg(F.min("offer").alias("offer")))
        lowered = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        parent = lowered.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = lowered.join(parent, lowered["label"] == parent["p"], "left").select(
            "node", F.least("label", "pl").alias("label"),
            (F.least("label", "pl") < F.col("old")).alias("moved"))
        previous = folder
        labels, folder = saved(jumped, "components")
        remove_output_dir(spark, previous)
    remove_output_dir(spark, both_folder)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("node", F.col("label").alias("component"), F.col("size").cast("long")))


def follow_to_root(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow child -> parent links repeatedly: node, root, depth (links followed).

    Pointer doubling: each round every unfinished node jumps to its current ancestor's
    ancestor, adding that ancestor's distance, so chains of length L finish in about
    log2(L) rounds. A node whose chain revisits a node never finishes; it gets NULL
    root and depth. Each node has at most one parent. Rounds stop once no unfinished
    node moves any more, which a node on or behind a cycle detects when the distance
    exceeds the number of linked nodes.
    """
    l = links.select(F.col(node).alias("n"), F.col(parent).alias("p")).where(
        F.col("n").isNotNull() & F.col("p").isNotNull()).distinct()
    l = checkpointed(l)
    total = l.count()
    has_parent = l.select(F.col("n").alias("hp"))
    state = (l.join(has_parent, l["p"] == has_parent["hp"], "left")
             .select("n", F.col("p").alias("anc"), F.lit(1).cast("long").alias("dist"),
                     F.col("hp").isNull().alias("done")))
    state = checkpointed(state)
    while True:
        open_rows = state.where(~F.col("done") & (F.col("dist") <= total)).limit(1).count()
        if open_rows == 0:
            break
        step = state.select(F.col("n").alias("sn"), F.col("anc").alias("sanc"),
                            F.col("dist").alias("sdist"), F.col("done").alias("sdone"))
        moved = state.join(step, state["anc"] == step["sn"], "left")
        advance = ~F.col("done") & F.col("sn").isNotNull()
        state = moved.select(
            "n",
            F.when(advance, F.col("sanc")).otherwise(F.col("anc")).alias("anc"),
            F.when(advance, F.col("dist") + F.col("sdist")).otherwise(F.col("dist")).alias("dist"),
            F.when(advance, F.col("sdone")).otherwise(F.col("done")).alias("done"))
        state = checkpointed(state)
    return state.select(
        F.col("n").alias("node"),
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"))
