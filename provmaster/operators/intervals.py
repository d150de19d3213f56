"""Joins by time: the version in force at a date, and versions that hold at the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str,
             since: str) -> DataFrame:
    """`events` with `in_force`: the row of `versions` that holds for their key at the date `at`.

    A version holds from its date `since` (NULL: always) until the key's next one, which counts
    from its first day. Events without a date, or before the first version, get NULL.

    Versions and the events' distinct dates are merged in one order per key, and each date takes
    the last version before it. So a key with very many events brings only its dates there; the
    events themselves meet their answers in an ordinary join.
    """
    row = F.struct(*versions.columns)
    dates = events.where(F.col(at).isNotNull()).select(*keys, F.col(at).alias("_at")).distinct()
    timeline = versions.select(*keys, F.col(since).alias("_at"), row.alias("in_force")).unionByName(
        dates, allowMissingColumns=True)
    # At one date, versions come before events.
    so_far = (Window.partitionBy(*keys)
              .orderBy(F.col("_at").asc_nulls_first(), F.col("in_force").isNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    answers = (timeline.select(*keys, "_at", F.col("in_force").isNull().alias("_asked"),
                               F.last("in_force", ignorenulls=True).over(so_far).alias("in_force"))
               .where("_asked").drop("_asked").withColumnRenamed("_at", at))
    return events.join(answers, [*keys, at], "left").select(*events.columns, "in_force")


def overlapping_pairs(spans: DataFrame, keys: Sequence[str], name: str, start: str, end: str,
                      bin_days: int = 730) -> DataFrame:
    """Pairs of rows with equal `keys` and different `name`s that hold at the same time.

    A row holds from `start` (NULL: always) to the day before `end` (NULL: for good), `end` being
    later than `start`. Returns `a` and `b`, the two rows as structs, `a` with the smaller name.

    Of two rows that overlap, one starts while the other holds. So each row stands once in the
    bin of time it starts in, and meets the rows that hold in that bin. Every pair is made once,
    and a crowded key is spread over its bins. The sides are always sorted and merged: estimates
    miss the copies per bin, so Spark would take the larger side for one small enough to broadcast.
    """
    bounds = spans.agg(F.min(start), F.max(start)).select(*[
        F.unix_date(c) for c in (f"min({start})", f"max({start})")]).first()
    first, last = bounds[0] or 0, bounds[1] or 0
    rows = spans.select(*keys, F.struct(*spans.columns).alias("row"),
                        F.coalesce(F.unix_date(start), F.lit(first - 1)).alias("_from"),
                        F.coalesce(F.unix_date(end), F.lit(last + 1)).alias("_to"))
    bin_of = lambda day: F.floor((day - F.lit(first - 1)) / bin_days)
    starting = rows.select(*keys, F.col("row").alias("new"), F.col("_from").alias("_begins"),
                           bin_of(F.col("_from")).alias("_bin"))
    holding = rows.withColumn("_bin", F.explode(F.sequence(bin_of(F.col("_from")), bin_of(F.col("_to") - 1))))
    first_of_two = (F.col("_from") < F.col("_begins")) | (F.col(f"row.{name}") < F.col(f"new.{name}"))
    met = (holding.hint("merge").join(starting, [*keys, "_bin"])
           .where((F.col("_from") <= F.col("_begins")) & (F.col("_begins") < F.col("_to"))
                  & (F.col(f"row.{name}") != F.col(f"new.{name}")) & first_of_two))
    in_order = F.col(f"row.{name}") < F.col(f"new.{name}")
    return met.select(F.when(in_order, F.col("row")).otherwise(F.col("new")).alias("a"),
                      F.when(in_order, F.col("new")).otherwise(F.col("row")).alias("b"))
