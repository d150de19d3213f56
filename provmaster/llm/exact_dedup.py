"""Exact duplicate documents by distributed most-significant-digit radix partitioning.

A document's key is its length followed by its bytes. Each pass splits the groups left by
the pass before by the next bytes of the text; groups that hold one document, or whose
texts have ended, are finished and drop out. Groups are compared by the bytes themselves,
so equality rests on no digest.

The first digit (length and 64 bytes) tells nearly all different texts apart, so only
real copies are carried on. Digits then grow sixteenfold: the number of passes follows the
logarithm of the longest text. Each pass counts its groups with a map-side aggregate, and
joins them back to their members, where adaptive execution splits a group holding a large
part of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import with_text, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _split(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose group by `keys` holds several documents, with its size, smallest id and name."""
    groups = (rows.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"),
                   F.min("row").alias("name"))
              .where("size > 1"))
    return rows.join(groups, keys)


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                first_digit: int = 64, next_digit: int = 4096, growth: int = 16) -> DataFrame:
    """Group documents whose texts are equal after white-space runs become one space.

    Returns one row per document: doc_id, keep_id (smallest id of its group), group_size,
    kept (whether this is that document) and text_sha256 of the normalised text. Null
    texts count as empty, and all empty texts are equal. Rows without an id are left out;
    rows repeating both id and text count once. An id repeated with other texts gives one
    row per text.
    """
    plain = with_text(docs, id_col, text_col).select(
        "doc_id", F.encode(F.regexp_replace("text", WHITE_SPACE, " "), "UTF-8").alias("body"))
    heads = written(
        plain.select("doc_id", F.sha2("body", 256).alias("text_sha256"),
                     F.length("body").alias("n_bytes"),
                     F.substring("body", 1, first_digit).alias("digit"))
        .dropDuplicates(["doc_id", "text_sha256"])
        # Groups are named by a row of theirs: an id may stand in several groups.
        .withColumn("row", F.monotonically_increasing_id()), "exact-dedup")
    open_rows = _split(heads, ["n_bytes", "digit"])
    ended = F.col("n_bytes") <= first_digit
    finished = [open_rows.where(ended).select("row", "first", "size")]
    rest = (open_rows.where(~ended).select("doc_id", "text_sha256", "row", F.col("name").alias("part"))
            .join(plain.select("doc_id", F.sha2("body", 256).alias("text_sha256"),
                               F.expr(f"substring(body, {first_digit + 1})").alias("rest")),
                  ["doc_id", "text_sha256"])
            .dropDuplicates(["row"]).drop("text_sha256"))
    width = next_digit
    while True:
        rest = written(rest, "exact-dedup")
        if rest.isEmpty():
            break
        open_rows = _split(rest.withColumn("digit", F.substring("rest", 1, width)),
                           ["part", "digit"])
        ended = F.length("rest") <= width
        finished.append(open_rows.where(ended).select("row", "first", "size"))
        rest = open_rows.where(~ended).select(
            "doc_id", "row", F.col("name").alias("part"),
            F.expr(f"substring(rest, {width + 1})").alias("rest"))
        width *= growth
    members = finished[0]
    for part in finished[1:]:
        members = members.unionByName(part)
    return (heads.select("doc_id", "text_sha256", "row").join(members, "row", "left")
            .select("doc_id", F.coalesce("first", "doc_id").alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("first", "doc_id") == F.col("doc_id")).alias("kept"),
                    "text_sha256"))
