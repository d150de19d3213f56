"""Text standardization as native column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provmaster.schemas import NOISE_TOKENS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part counts as ''; trimmed of spaces.

    Never NULL: both parts missing give ''. Inner spaces, case and accents are kept.
    """
    return F.trim(F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "),
                           F.coalesce(_c(last), F.lit(""))))


def postal_prefix(z: Column | str) -> Column:
    """Five-character postal prefix: trim spaces, drop every hyphen, keep five characters.

    No digit check and no padding, so '2134' stays '2134'. NULL gives ''.
    """
    cleaned = F.replace(F.trim(F.coalesce(_c(z), F.lit(""))), F.lit("-"), F.lit(""))
    return F.substring(cleaned, 1, 5)


def name_tokens(name: Column | str, noise: tuple[str, ...] = NOISE_TOKENS) -> Column:
    """Tokens of a name prepared for matching, in their original order.

    Upper-case; every character outside A-Z, 0-9 and space becomes a space; split on
    spaces; drop empty and noise tokens. Punctuation splits before noise removal, so
    'L.L.C.' survives as 'L L C'. Repeated tokens are kept. NULL gives an empty array.
    """
    cleaned = F.regexp_replace(F.upper(F.coalesce(_c(name), F.lit(""))), r"[^A-Z0-9 ]", " ")
    noise_arr = F.array(*[F.lit(t) for t in noise])
    return F.filter(F.split(cleaned, " "),
                    lambda t: (t != "") & ~F.array_contains(noise_arr, t))


def normalize_name(name: Column | str, noise: tuple[str, ...] = NOISE_TOKENS) -> Column:
    """Normalized match name: the tokens of `name_tokens` joined by single spaces."""
    return F.array_join(name_tokens(name, noise), " ")


def token_sorted_name(name: Column | str, noise: tuple[str, ...] = NOISE_TOKENS) -> Column:
    """Normalized name with tokens sorted by code point: the input of token-sort scoring."""
    return F.array_join(F.array_sort(name_tokens(name, noise)), " ")
