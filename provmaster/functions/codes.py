"""Code lookups and validity checks as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provmaster.schemas import (
    TIN_PRESENT, TIN_SENTINELS, TIN_SUPPRESSED, TYPE_LABELS, UNKNOWN_TYPE_LABEL,
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_label(entity_type: Column | str) -> Column:
    """'1' is a person, '2' an organization; anything else, NULL included, is Unknown."""
    et = _c(entity_type)
    expr = F.when(et == "1", F.lit(TYPE_LABELS["1"]))
    expr = expr.when(et == "2", F.lit(TYPE_LABELS["2"]))
    return expr.otherwise(F.lit(UNKNOWN_TYPE_LABEL))


def tin_status(ein: Column | str) -> Column:
    """Status of the tax id without exposing it: suppressed when blank or a sentinel."""
    cleaned = F.upper(F.trim(F.coalesce(_c(ein), F.lit(""))))
    return (F.when(cleaned.isin(*TIN_SENTINELS), F.lit(TIN_SUPPRESSED))
            .otherwise(F.lit(TIN_PRESENT)))


def present_slots(columns: list[str], slot_count: int) -> list[int]:
    """Slot numbers whose code column exists; absent slots are skipped."""
    return [i for i in range(1, slot_count + 1) if f"code_{i}" in columns]


def switch_col(columns: list[str], i: int) -> Column:
    name = f"switch_{i}"
    return F.col(name) if name in columns else F.lit(None).cast("string")


def primary_taxonomy(columns: list[str], slot_count: int) -> Column:
    """Code of the lowest slot whose switch is exactly 'Y' and whose code is filled.

    When no slot qualifies, slot 1's code, which may be NULL even if later slots are
    filled. 'y' is not 'Y'.

    The slots are put in an array: one branch per slot makes Spark generate a method so long
    that Java never compiles it, which slows every other column of the row too.
    """
    slots = present_slots(columns, slot_count)
    flagged = [F.when(switch_col(columns, i) == "Y", F.col(f"code_{i}")) for i in slots]
    fallback = F.col("code_1") if "code_1" in columns else F.lit(None).cast("string")
    return F.coalesce(F.get(F.array_compact(F.array(*flagged)), F.lit(0)), fallback) if flagged else fallback


def is_ten_digits(npi: Column | str) -> Column:
    """True when the id is exactly ten ASCII digits."""
    return F.coalesce(_c(npi).rlike(r"^[0-9]{10}\z"), F.lit(False))


def npi_check_digit_ok(npi: Column | str) -> Column:
    """Luhn check of a ten-digit id with the '80840' prefix: True when the tenth digit fits.

    Only meaningful for ten-digit ids; digits are doubled from the right, starting at the
    digit next to the check digit.
    """
    full = F.concat(F.lit("80840"), _c(npi))
    digits = F.transform(F.sequence(F.lit(1), F.lit(15)),
                         lambda i: F.ascii(F.substring(full, F.lit(16) - i, 1)) - 48)
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(15)), F.lit(0),
        lambda acc, i: acc + F.when(
            i % 2 == 0,
            F.when(F.element_at(digits, i) * 2 > 9, F.element_at(digits, i) * 2 - 9)
            .otherwise(F.element_at(digits, i) * 2),
        ).otherwise(F.element_at(digits, i)),
    )
    return total % 10 == 0
