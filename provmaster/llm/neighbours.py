"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. An index block keeps one
inverted file per pivot: the vectors that have it among their nearest, with its place in
their order. A query reads the files of its own nearest pivots, which is enough to give every
vector's footrule distance (the sum of differences in place), and the inner product is
computed for the share of vectors with the smallest distance.

Vectors and queries are dealt into blocks of fixed size, and each pair of blocks is searched
by one task. Equal vectors are indexed only as often as one answer can name them, so a vector
repeated on a third of all rows costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.llm.corpus import written

PIVOTS, NEAREST = 256, 64
INDEX_BLOCK, QUERY_BLOCK = 16_384, 2_048


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows that can be compared: vec_id and vector (doubles).

    Left out: null ids; vectors that are null, empty, zero, or hold a null or non-finite
    component; and vectors whose length isn't the most common one.
    """
    usable = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"),
                             F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
              .where("vec_id is not null and vector is not null")
              .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
              .where("exists(vector, x -> x <> 0)"))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("vector") == (sizes["n"] if sizes else 0))


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


class _InvertedFiles:
    """For every pivot, the vectors near it and the pivot's place in their order."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        orders = _orders(vectors, pivots)
        self.size, self.depth = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        cuts = np.searchsorted(orders.ravel()[by_pivot], np.arange(1, len(pivots)))
        self.members = np.split(by_pivot // self.depth, cuts)
        self.places = np.split((by_pivot % self.depth).astype(np.int16), cuts)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Every vector's footrule distance to a query's order, up to a constant.

        A pivot outside an order counts as standing right after its end.
        """
        total = np.zeros(self.size, np.int16)
        for place, pivot in enumerate(order):
            there = self.places[pivot]
            total[self.members[pivot]] += np.abs(there - place) + there - (2 * self.depth - place)
        return total


def nearest(vectors: DataFrame, queries: DataFrame, top: int, share: float = 0.2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `top` vectors with the largest inner product for each query row.

    `queries` are rows of `vectors` (by id); a row never answers itself. Returns query_id,
    rank (from 1), vec_id and score (the inner product in double precision), ties to the
    smaller vec_id. `share` of each index block is compared exactly: more finds more, 1 finds
    all. Meant for vectors of similar length, such as normalised embeddings. Rows that
    `usable_vectors` leaves out take no part; a repeated id counts once per different vector.
    """
    usable = written(usable_vectors(vectors, id_col, vector_col).distinct(), "neighbours")
    asked = (usable.join(queries.select(F.col(f"`{id_col}`").cast("long").alias("vec_id")).distinct(),
                         "vec_id", "left_semi"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    # An answer names at most top + 1 of several equal vectors: those with the smallest ids.
    indexed = written(usable.withColumn("nth", F.row_number().over(same))
                      .where(F.col("nth") <= top + 1).drop("nth"), "neighbours")
    wanted = written(asked.groupBy("vector").agg(F.min("vec_id").alias("asked")), "neighbours")
    pivots = np.array([r["vector"] for r in indexed.orderBy(F.xxhash64("vec_id"), "vec_id")
                       .limit(PIVOTS).collect()])
    index_blocks = 1 + indexed.count() // INDEX_BLOCK
    query_blocks = 1 + wanted.count() // QUERY_BLOCK

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"asked": [], "vec_id": [], "score": []}
        if len(index) and len(asked):
            index = index.sort_values("vec_id")
            ids, rows = index["vec_id"].to_numpy(), np.stack(index["vector"])
            files = _InvertedFiles(rows, pivots)
            questions = np.stack(asked["vector"])
            compared = min(len(rows), max(50 * top, int(np.ceil(share * len(rows)))))
            for name, question, order in zip(asked["asked"], questions, _orders(questions, pivots)):
                near = np.arange(len(rows))
                if compared < len(rows):
                    near = np.sort(np.argpartition(files.footrule(order), compared)[:compared])
                scores = (rows[near] * question).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:top + 1]
                out["asked"].extend([name] * len(best))
                out["vec_id"].extend(ids[near[best]])
                out["score"].extend(scores[best])
        return pd.DataFrame(out).astype({"asked": "int64", "vec_id": "int64", "score": "float64"})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = indexed.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(index_blocks)).cast("int").alias("ib"),
                          every(query_blocks).alias("qb"))
    right = wanted.select("*", F.pmod(F.xxhash64("asked"), F.lit(query_blocks)).cast("int").alias("qb"),
                          every(index_blocks).alias("ib"))
    found = (left.groupBy("ib", "qb").cogroup(right.groupBy("ib", "qb"))
             .applyInPandas(search, "asked long, vec_id long, score double"))
    best_first = [F.desc("score"), F.col("vec_id")]
    found = (found.withColumn("nth", F.row_number().over(Window.partitionBy("asked").orderBy(*best_first)))
             .where(F.col("nth") <= top + 1).drop("nth"))
    answers = (asked.select(F.col("vec_id").alias("query_id"), "vector")
               .join(wanted, "vector").drop("vector").join(found, "asked")
               .where("vec_id <> query_id"))
    return (answers.withColumn("rank", F.row_number().over(
                Window.partitionBy("query_id").orderBy(*best_first)))
            .where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))
