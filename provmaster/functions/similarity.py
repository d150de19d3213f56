"""Token-sort similarity of normalized names, exact, as native Spark SQL expressions.

score(a, b) = 200 * LCS(a, b) / (len(a) + len(b)), where a and b are the token-sorted
normalized names and LCS is the length of their longest common character subsequence.
This is insert/delete similarity, not edit distance: 'MERCY CLINIC' against
'MERCY CLINICAL' scores 92.31.

LCS is computed with the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and
Reid (2001) in the form given by Hyyroe (2004). One string, the *pattern*, is turned
once per row into one bitmask per alphabet character (bit p set when the character sits
at position p). The other string, the *text*, is turned once per row into the alphabet
indices of its characters. Scoring a pair then folds over the text:

    u = v & mask[c];  v = (v + u) | (v - u)      with v starting as all ones
    LCS = len(pattern) - popcount(v)

Patterns of up to 62 characters fit one 64-bit word, so the addition never overflows.
Longer patterns are split into 62-bit words and the addition carries between words.
Everything runs as higher-order SQL functions inside the JVM; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a normalized name can hold: upper-case letters, digits and the space.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "
WORD_BITS = 62
_WORD_MASK = (1 << WORD_BITS) - 1


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def char_indices(name_col: str) -> Column:
    """Alphabet index (0 to 36) of every character of a normalized name."""
    s = _q(name_col)
    return F.expr(
        f"if(length({s}) = 0, cast(array() as array<int>), "
        f"transform(sequence(1, length({s})), "
        f"i -> instr('{ALPHABET}', substring({s}, i, 1)) - 1))"
    )


def pattern_masks(idx_col: str) -> Column:
    """Per alphabet character, the 62-bit words marking its positions in the name.

    Takes the column built by `char_indices`; gives array<array<bigint>> of 37 entries,
    each holding ceil(len / 62) words.
    """
    idx = _q(idx_col)
    return F.expr(
        f"if(size({idx}) = 0, cast(array() as array<array<bigint>>), "
        f"transform(sequence(0, {len(ALPHABET) - 1}), k -> "
        f"transform(sequence(0, cast(ceil(size({idx}) / {WORD_BITS}.0) as int) - 1), w -> "
        f"aggregate(sequence(w * {WORD_BITS}, least(size({idx}), (w + 1) * {WORD_BITS}) - 1), "
        f"0L, (acc, p) -> acc | if({idx}[p] = k, shiftleft(1L, p - w * {WORD_BITS}), 0L)))))"
    )


def lcs_length(pattern_len: str, masks: str, text_idx: str) -> Column:
    """Exact LCS length of a pattern (given by its length and masks) and a text."""
    n, m, t = _q(pattern_len), _q(masks), _q(text_idx)
    full = f"(shiftleft(1L, {n}) - 1L)"
    single = (
        f"{n} - bit_count(aggregate({t}, {full}, "
        f"(v, c) -> ((v + (v & {m}[c][0])) | (v & ~{m}[c][0])) & {full}))"
    )
    top = f"(shiftleft(1L, {n} - w * {WORD_BITS}) - 1L)"
    init = (
        f"transform(sequence(0, size({m}[0]) - 1), w -> "
        f"if(w < size({m}[0]) - 1, {_WORD_MASK}L, {top}))"
    )
    step = (
        f"aggregate(sequence(0, size(v) - 1), "
        f"named_struct('carry', 0L, 'out', cast(array() as array<bigint>)), "
        f"(acc, w) -> named_struct("
        f"'carry', shiftright(v[w] + (v[w] & {m}[c][w]) + acc.carry, {WORD_BITS}), "
        f"'out', concat(acc.out, array(((v[w] + (v[w] & {m}[c][w]) + acc.carry) "
        f"& {_WORD_MASK}L) | (v[w] & ~{m}[c][w])))), "
        f"acc -> acc.out)"
    )
    popcount = (
        f"aggregate(array(aggregate({t}, {init}, (v, c) -> {step})), 0, "
        f"(s0, vf) -> s0 + aggregate(sequence(0, size(vf) - 1), 0, "
        f"(s, w) -> s + bit_count(vf[w] & if(w < size(vf) - 1, {_WORD_MASK}L, {top})))) "
    )
    multi = f"{n} - {popcount}"
    return F.expr(
        f"CASE WHEN {n} = 0 OR size({t}) = 0 THEN 0 "
        f"WHEN {n} <= {WORD_BITS} THEN {single} ELSE {multi} END"
    )


def ratio(lcs: Column, len_a: Column, len_b: Column) -> Column:
    """200 * LCS / (len_a + len_b) as a double; 0 when both names are empty."""
    total = len_a + len_b
    return F.when(total == 0, F.lit(0.0)).otherwise(
        (F.lit(200) * lcs).cast("double") / total.cast("double"))


def may_reach(len_a: Column, len_b: Column, threshold: float) -> Column:
    """Lossless length bound: False only for pairs that cannot score `threshold`.

    LCS is at most the shorter length, so 200 * min(len) / (len_a + len_b) bounds the
    score from above.
    """
    return (F.lit(200.0) * F.least(len_a, len_b)) >= F.lit(float(threshold)) * (len_a + len_b)

