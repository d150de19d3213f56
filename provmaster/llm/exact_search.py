"""Exact search for the vectors with the largest inner products, by vector-approximation files.

Vectors are taken in fixed steps, so components and scores are whole numbers and don't depend
on the order of summation. Every block of vectors is kept with an approximation file: each
component's cell on a coarse grid. A query scans the cells, which bound its score with every
vector from above, and then reads exact vectors in the order of their bounds until no bound
left can reach the last place of its answer. So nothing is missed, whatever the data.

A search of a stated set of queries against all rows has to look at every pair. Blocks of
vectors and of queries are packed into one row each and meet pairwise, so the shuffle moves
each block once for every block of the other side, and each pair of blocks answers with no
more than the places asked for. Equal vectors are searched and indexed only as often as an
answer can name them: a vector on a third of all rows costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.llm.corpus import written

CELLS = 64                       # on the grid, from the smallest to the largest component
INDEX_VALUES = 1 << 21           # components in a block of vectors
QUERY_VALUES = 1 << 16           # components in a block of queries
SCANNED_AT_ONCE = 1 << 20        # bounds held at a time


def fixed_point_vectors(vectors: DataFrame, steps: int, id_col: str, vector_col: str) -> DataFrame:
    """Rows that can be compared: vec_id and vector, each component as floor(steps * x).

    Left out: null ids, and vectors that are null or hold a null or non-finite component.
    Shorter vectors are filled up with zeros to the longest one's length.
    """
    usable = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"),
                             F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
              .where("vec_id is not null and vector is not null")
              .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"))
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    return usable.select("vec_id", F.expr(
        f"concat(transform(vector, x -> floor({steps} * x)), "
        f"array_repeat(0L, {size} - size(vector)))").alias("vector"))


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors as the rows of a matrix."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = values.chunk(0)
    return ids, values.flatten().to_numpy().reshape(len(ids), -1)


def _blocks(rows: DataFrame, blocks: int, low: int, width: int) -> DataFrame:
    """Rows packed into blocks: ids, exact vectors and, one byte a component, their cells."""
    schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("exact", pa.binary()),
                        ("cells", pa.binary())])

    def pack(table: pa.Table) -> pa.Table:
        ids, exact = _packed(table)
        cells = ((exact - low) // width).astype(np.uint8)
        return pa.Table.from_pylist([{"block": table["block"][0].as_py(), "ids": ids.tobytes(),
                                      "exact": exact.tobytes(), "cells": cells.tobytes()}], schema)

    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .groupBy("block").applyInArrow(pack, "block long, ids binary, exact binary, cells binary"))


def best_in_block(queries: np.ndarray, exact: np.ndarray, cells: np.ndarray, low: int,
                  width: int, top: int):
    """For each query, the places and scores of the `top` best rows of `exact`, best first.

    Rows are in the order that decides ties. A cell c holds the values from low + width * c
    to width - 1 above that.
    """
    grid = cells.astype(np.float64).T
    at_once = max(1, SCANNED_AT_ONCE // max(1, len(exact)))
    for begin in range(0, len(queries), at_once):
        part = queries[begin:begin + at_once]
        above = low * part.sum(axis=1) + (width - 1) * np.maximum(part, 0).sum(axis=1)
        bounds = width * (part.astype(np.float64) @ grid) + above[:, None]
        for query, bound in zip(part, bounds):
            count = min(len(exact), 4 * top)
            near = np.argpartition(-bound, count - 1)[:count]
            scores = exact[near] @ query
            if count < len(exact):
                certain = np.partition(scores, count - top)[count - top]
                bound[near] = -np.inf
                more = np.flatnonzero(bound >= certain)
                near, scores = np.append(near, more), np.append(scores, exact[more] @ query)
            best = np.lexsort((near, -scores))[:top]
            yield near[best], scores[best]


def search(vectors: DataFrame, queries: DataFrame, top: int, steps: int = 64,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `top` vectors with the largest inner product for each query row, exactly.

    `queries` are rows of `vectors` (by id); a row never answers itself. Components count as
    floor(steps * x), and scores are their whole-numbered inner products, which must stay
    below 2^53. Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id;
    fewer than `top` rows if there are fewer vectors. Vectors of zeros take part; rows that
    `fixed_point_vectors` leaves out don't. A repeated id counts once per different vector.
    """
    usable = written(fixed_point_vectors(vectors, steps, id_col, vector_col).distinct(), "exact-search")
    asked = usable.join(queries.select(F.col(f"`{id_col}`").cast("long").alias("vec_id")).distinct(),
                        "vec_id", "left_semi")
    # An answer names at most top + 1 of several equal vectors: those with the smallest ids.
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = written(usable.withColumn("nth", F.row_number().over(same))
                      .where(F.col("nth") <= top + 1).drop("nth"), "exact-search")
    wanted = written(asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "exact-search")
    facts = indexed.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")),
                        F.max(F.size("vector")), F.count(F.lit(1))).first()
    low, high, size = facts[0] or 0, facts[1] or 0, max(1, facts[2] or 0)
    width = (high - low) // CELLS + 1
    index_blocks = 1 + facts[3] * size // INDEX_VALUES
    query_blocks = 1 + wanted.count() * size // QUERY_VALUES

    def answer(index: pa.Table, questions: pa.Table) -> pa.Table:
        found = {"asked": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)],
                 "score": [np.zeros(0, np.int64)]}
        if index.num_rows and questions.num_rows:
            (block,), (own,) = index.to_pylist(), questions.to_pylist()
            ids, names = (np.frombuffer(row["ids"], np.int64) for row in (block, own))
            exact, rows = (np.frombuffer(row["exact"], np.int64).reshape(len(n), -1)
                           for row, n in ((block, ids), (own, names)))
            cells = np.frombuffer(block["cells"], np.uint8).reshape(exact.shape)
            for name, (near, scores) in zip(names, best_in_block(rows, exact, cells, low, width, top + 1)):
                found["asked"].append(np.full(len(near), name))
                found["vec_id"].append(ids[near])
                found["score"].append(scores)
        return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = _blocks(indexed, index_blocks, low, width).withColumn("query_block", every(query_blocks))
    right = (_blocks(wanted, query_blocks, low, width).drop("cells")
             .withColumnRenamed("block", "query_block").withColumn("block", every(index_blocks)))
    found = (left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
             .applyInArrow(answer, "asked long, vec_id long, score long"))
    best_first = [F.desc("score"), F.col("vec_id")]
    found = (found.withColumn("nth", F.row_number().over(Window.partitionBy("asked").orderBy(*best_first)))
             .where(F.col("nth") <= top + 1).drop("nth"))
    answers = (asked.select(F.col("vec_id").alias("query_id"), "vector")
               .join(wanted.withColumnRenamed("vec_id", "asked"), "vector").drop("vector")
               .join(found, "asked").where("vec_id <> query_id"))
    return (answers.withColumn("rank", F.row_number().over(
                Window.partitionBy("query_id").orderBy(*best_first)))
            .where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score"))
