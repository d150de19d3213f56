"""Keyed deduplication that stays correct and balanced when one key is very hot.

Picking "one row per key" is a rank-1 filter over a window ordered by the preference
and then by every column. Spark applies the rank limit on the map side too, so a key
that holds a third of all rows sends one row per map partition, not all its rows, to a
single task. The order covers every column, so the choice is deterministic: rerunning
a task after a lost executor picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
RECENCY = ["_updated", "_release", "_digest"]


def pick_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                     largest: bool = True) -> DataFrame:
    """One whole row per key: the largest (or smallest) by `order`, then by all columns.

    `order` expressions are compared first, NULL below any value; remaining ties are
    broken by the row's own columns, so only whole repeats are ever interchangeable.
    Written as a rank-1 filter over a window: Spark keeps one row per key and map
    partition before the shuffle, so a key holding a third of all rows still moves one
    row per partition.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in keys]
    sort = [o.desc_nulls_last() if largest else o.asc_nulls_first()
            for o in list(order) + others]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*sort)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def registry_date(col: Column | str) -> Column:
    """A registry MM/DD/YYYY date; NULL when missing or unreadable."""
    return F.try_to_date(col, "MM/dd/yyyy")


def with_recency(registry: DataFrame) -> DataFrame:
    """Registry rows with the `RECENCY` columns that rank an npi's rows.

    They are the update date (NULL when missing or unreadable), the release file's name and
    a digest of the whole row, so that the order is total without carrying every column.
    """
    present = lambda c: F.col(c) if c in registry.columns else F.lit(None).cast("string")
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\x01"))
              for c in sorted(registry.columns)]
    return registry.select("*", *[c.alias(n) for n, c in zip(RECENCY, [
        registry_date(present("last_update")), present("source_file"),
        F.md5(F.concat_ws("\x1f", *values))])])


def newest_per_key(rows: DataFrame, keys: Sequence[str] = ("npi",)) -> DataFrame:
    """One row per key: the last by the `RECENCY` columns, which it must hold."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in RECENCY])
    return rows.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(registry: DataFrame, key: str = "npi") -> DataFrame:
    """The current whole row per key: latest update date, then greatest release file name.

    Unreadable or missing dates rank earliest, so a late row carrying an older date never
    replaces a newer one, and applying the same files twice or in another order gives
    the same result.
    """
    return newest_per_key(with_recency(registry), [key]).select(*registry.columns)


def smallest_name_per_key(df: DataFrame, key: str = "ccn", name: str = "name") -> DataFrame:
    """One row per key preferring the smallest name by code point, NULL names last."""
    return pick_row_per_key(df, [key], [F.col(name).isNull(), F.col(name)], largest=False)


def distinct_with_counts(df: DataFrame, cols: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Distinct combinations of `cols`, NULL equal to NULL, with how many rows carry each."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
