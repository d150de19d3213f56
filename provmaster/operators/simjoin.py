"""Exact similarity self-join of names within blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.operators.namepairs import compared, name_tiles
from provmaster.session import checkpointed


def similar_pairs(items: DataFrame, threshold: float, id_col: str = "id",
                  block_col: str = "block", name_col: str = "name") -> DataFrame:
    """Pairs (id_a < id_b) in one block whose names score at least `threshold`.

    `items` holds one row per id with a block key and a token-sorted normalized name.
    Returns id_a, id_b, match_score. Every two tiles of a block meet once, and a tile meets
    itself, so only tiles are copied, never pairs.
    """
    names = items.select(F.col(block_col).alias("block"), F.col(id_col).alias("id"),
                         F.col(name_col).alias("words"))
    tiles = checkpointed(name_tiles(names, "a"))
    others = tiles.select("block", F.col("a_salt").alias("b_salt"), F.col("a").alias("b"))
    apart = compared(tiles.join(others, "block").where("a_salt < b_salt"), threshold)
    within = compared(tiles.select("*", F.col("a_salt").alias("b_salt"), F.col("a").alias("b")),
                      threshold).where("a_id < b_id")
    return apart.unionByName(within).select(F.least("a_id", "b_id").alias("id_a"),
                                            F.greatest("a_id", "b_id").alias("id_b"), "match_score")
