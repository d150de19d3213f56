"""Row orders that let readers skip most of a table, whichever of several columns they filter by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PLACE = "_place"


def along_curve(df: DataFrame, columns: Sequence[str], bits: int = 5) -> DataFrame:
    """`df` dealt into partitions and sorted along a space-filling curve through `columns`.

    Each column's values are cut, in their order, into up to 2^`bits` steps with like numbers of
    rows, and the steps' bits are interleaved (Z-order). Every file then spans a narrow range
    of each column, so a filter on any of them skips most files by their smallest and largest
    values. Meant for columns with far fewer values than the table has rows, such as codes.
    """
    steps = []
    for i, column in enumerate(columns):
        counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        before = F.sum("_n").over(Window.orderBy(F.col("_value").asc_nulls_first())) - F.col("_n")
        total = F.sum("_n").over(Window.partitionBy())
        step = f"_step{i}"
        steps.append(step)
        ranked = counts.select("_value", F.floor(before / total * (1 << bits)).alias(step))
        df = df.join(ranked, df[column].eqNullSafe(ranked["_value"]), "left").drop("_value")
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, step in enumerate(steps):
            digit = F.shiftright(step, bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(digit, bit * len(steps) + len(steps) - 1 - i)
    return (df.withColumn(_PLACE, place).drop(*steps).repartitionByRange(_PLACE, *columns)
            .sortWithinPartitions(_PLACE, *columns).drop(_PLACE))
