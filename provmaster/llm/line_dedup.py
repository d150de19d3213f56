"""Removal of boilerplate lines: those that stand on many different sites.

A line's spread is the number of distinct sites that hold it. HyperLogLog sketches, one per
line hash, estimate it; partial sketches are merged by the aggregation itself, so a line on a
third of all pages moves one small row per task. Lines whose estimate is far from the
threshold are decided by it; those near the threshold get an exact distinct count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import written

ERROR = 0.05  # relative standard deviation of the sketches


def boilerplate_lines(lines: DataFrame, sites: int) -> DataFrame:
    """Line hashes found on at least `sites` distinct sites; `lines` has line and site.

    The decision is exact for every line whose estimate lies within four standard errors of
    the threshold.
    """
    spread = written(lines.groupBy("line").agg(F.approx_count_distinct("site", ERROR).alias("about"))
                     .where(F.col("about") >= sites * (1 - 4 * ERROR)), "line-dedup")
    clear = F.col("about") > sites * (1 + 4 * ERROR)
    exact = (lines.join(spread.where(~clear), "line", "left_semi")
             .distinct().groupBy("line").count().where(F.col("count") >= sites))
    return spread.where(clear).select("line").unionByName(exact.select("line"))


def remove_boilerplate(docs: DataFrame, sites: int, id_col: str = "doc_id",
                       text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Drop the lines that at least `sites` distinct sites hold, wherever they stand.

    Lines are compared without the white space around them; blank lines stay. Returns one row
    per row of `docs` with an id: doc_id, text (the remaining lines), n_lines and n_removed. A
    null text counts as empty, and a null site is no site. Rows repeating an id are told apart
    by their texts.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
                        F.col(f"`{site_col}`").cast("string").alias("site")).where("doc_id is not null")
    stripped = F.regexp_replace("part", r"^\s+|\s+$", "")
    lines = written(
        texts.select("doc_id", "site", F.xxhash64("text").alias("version"),
                     F.posexplode(F.split("text", "\n")).alias("at", "part"))
        .where(stripped != "")
        .select("doc_id", "version", "at", "site", F.unhex(F.md5(stripped)).alias("line")),
        "line-dedup")
    boilerplate = boilerplate_lines(lines.select("line", "site"), sites)
    gone = (lines.join(boilerplate, "line").groupBy("doc_id", "version")
            .agg(F.collect_set("at").alias("gone")))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()),
                        ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                parts, gone = text.split("\n"), set(gone or ())
                total.append(len(parts))
                removed.append(len(gone))
                kept.append("\n".join([p for i, p in enumerate(parts) if i not in gone])
                            if gone else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], schema=schema)

    return (texts.select("doc_id", "text", F.xxhash64("text").alias("version"))
            .join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "gone")
            .mapInArrow(cut, "doc_id long, text string, n_lines long, n_removed long"))
