"""Unpivoting numbered column groups into long rows in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.functions.codes import present_slots, switch_col
from provmaster.schemas import SLOT_COUNT


def unpivot_slots(df: DataFrame, id_cols: Sequence[str] = ("npi",),
                  slot_count: int = SLOT_COUNT, primary_flag: str = "Y") -> DataFrame:
    """One row per filled taxonomy slot: ids, taxonomy_code, is_primary, slot.

    The slots of a row become an array of structs that is filtered and inlined, so the
    source is scanned once and nothing is shuffled. is_primary is True exactly when the
    slot's switch equals `primary_flag` (case matters); a slot without a code gives no
    row, even when flagged. Absent slot columns are skipped; with none at all the result
    is a typed empty table.
    """
    slots = present_slots(df.columns, slot_count)
    ids = [F.col(c) for c in id_cols]
    if not slots:
        return df.select(*ids, F.lit(None).cast("string").alias("taxonomy_code"),
                         F.lit(None).cast("boolean").alias("is_primary"),
                         F.lit(None).cast("int").alias("slot")).where(F.lit(False))
    entries = F.array(*[
        F.struct(F.col(f"code_{i}").alias("taxonomy_code"),
                 F.coalesce(switch_col(df.columns, i) == primary_flag, F.lit(False))
                 .alias("is_primary"),
                 F.lit(i).cast("int").alias("slot"))
        for i in slots
    ])
    filled = F.filter(entries, lambda e: e["taxonomy_code"].isNotNull())
    return df.select(*ids, F.inline(filled))
