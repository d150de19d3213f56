"""Helpers shared by the corpus operators: written intermediate tables and byte views."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmaster.operators.dedup import pick_row_per_key
from provmaster.session import new_output_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written as a Parquet table in the shared folder and read back.

    Cuts the lineage: what follows rereads the table after an executor is lost, and
    several consumers share one computation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, `doc_id` and `text`: rows without an id left out, null texts empty.

    Other columns are dropped here, so their names can't clash with an operator's own.
    """
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).where("doc_id is not null")


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo `modulus`: a fixed split of the documents."""
    return F.crc32(F.col(f"`{id_col}`").cast("string")) % modulus


def text_bytes(df: DataFrame) -> int:
    """Total UTF-8 bytes of `text`, for sizing partitions."""
    return df.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow string column's bytes, end to end, and the n + 1 offsets of its values."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column) or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def return_memory() -> None:
    """Hand freed memory back to the system.

    The C library keeps the space of freed arrays, and Spark keeps its Python workers for later
    tasks, so an executor would otherwise hold the largest arrays of all of them at once.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so per-byte arrays stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def one_row_per_id(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`docs` with one row for each id: of rows repeating an id, the smallest by all columns.

    Ids are counted first, so texts move only if an id does repeat.
    """
    if docs.groupBy(f"`{id_col}`").count().where("count > 1").isEmpty():
        return docs
    return pick_row_per_key(docs, [id_col], largest=False)


def with_own_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """`docs` with an id of its own for every row, so that no text is lost over its id.

    Rows without an id, and all but one row of a repeated id, get new ids above the largest
    given one. Ids are looked at first, so texts move only if some do need one.
    """
    ids = docs.groupBy(f"`{id_col}`").agg(F.count(F.lit(1)).alias("n"))
    if ids.where(F.col(f"`{id_col}`").isNull() | (F.col("n") > 1)).isEmpty():
        return docs
    largest = docs.agg(F.max(f"`{id_col}`")).first()[0] or 0
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "own-ids")
    keepers = (rows.where(F.col(f"`{id_col}`").isNotNull())
               .groupBy(f"`{id_col}`").agg(F.min("_row").alias("_row"))
               .select("_row", F.lit(True).alias("_keeps")))
    own = F.when(F.col("_keeps"), F.col(f"`{id_col}`")).otherwise(F.col("_row") + (largest + 1))
    return rows.join(keepers, "_row", "left").select(
        [own.alias(c) if c == id_col else F.col(f"`{c}`") for c in docs.columns])


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
