"""Near duplicates by SimHash fingerprints, met in the middle of their Hamming balls.

Two 64-bit fingerprints at most r bits apart share at least one variant within r / 2 bits
of both (r even). So each distinct fingerprint stands for all its variants within half the
radius, and fingerprints meeting on a variant are linked.

A fingerprint has thousands of variants, but few different leading bits among them. Only
the fingerprint is sent, once to each group of leading bits that one of its variants
starts with, and the receiving task spells out the variants that belong to its group. The
number of leading bits follows the number of fingerprints, so a group's variants fit in
memory; a group that is denser than expected is split by further bits in the task.

Copies of a fingerprint are reduced to one row before any of this, and fingerprints
meeting on a variant are linked in a star, so large groups of copies make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import with_text, written
from provmaster.operators.graph import connected_components

BITS = 64
VARIANTS_AT_ONCE = 3_000_000


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z is lower-cased and words are split at ASCII white space. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes.
    """
    found = text.lower().split()
    if not found:
        return 0
    plain = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], seed) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's fingerprint as a signed 64-bit integer: doc_id, fingerprint."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, words, seed) for t in
                     batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], schema=schema)

    return with_text(docs, id_col, text_col).mapInArrow(
        compute, "doc_id long, fingerprint long")


def _flips(bits: int, most: int) -> list[int]:
    """Masks that flip at most `most` of the lowest `bits` bits."""
    return [sum(1 << b for b in chosen) for k in range(most + 1)
            for chosen in combinations(range(bits), k)]


def _meeting(values: np.ndarray, spent: np.ndarray, free: int, half: int):
    """Index pairs of fingerprints that share a variant, each linked to one per variant.

    `values` agree on all but their lowest `free` bits once `spent` flips are made there;
    up to `half` - `spent` more flips may follow in the free bits.
    """
    sizes = np.array([len(_flips(free, half - s)) for s in range(half + 1)])
    if free > 4 and sizes[spent].sum() > VARIANTS_AT_ONCE:
        bits = free - 4
        lead = (values >> np.uint64(bits)) & np.uint64(15)
        for group in range(16):
            used = spent + np.bitwise_count(lead ^ np.uint64(group))
            near = np.flatnonzero(used <= half)
            if len(near) > 1:
                for a, b in _meeting(values[near], used[near], bits, half):
                    yield near[a], near[b]
        return
    low = values & np.uint64((1 << free) - 1)
    variants, owners = [], []
    for s in range(half + 1):
        own = np.flatnonzero(spent == s)
        masks = np.array(_flips(free, half - s), np.uint64)
        variants.append((low[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    met = np.flatnonzero(shared[at] == variants)
    met = met[np.lexsort((owners[met], at[met]))]
    group, member = at[met], owners[met]
    first = member[np.searchsorted(group, group)]
    other = first != member
    yield first[other], member[other]


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Pairs of distinct fingerprints at most `distance` (even) bits apart, columns a, b.

    Not every such pair is listed, but any two are joined by a chain of listed pairs.
    """
    if distance % 2:
        raise ValueError("the distance must be even to be met in the middle")
    half = distance // 2
    expected = distinct.count() * len(_flips(BITS, half))
    lead = min(24, max(4, (expected // VARIANTS_AT_ONCE).bit_length()))
    free = BITS - lead

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        group = np.uint64(rows["lead"].iloc[0])
        spent = np.bitwise_count((values >> np.uint64(free)) ^ group).astype(np.int64)
        pairs = [np.stack(p, axis=1) for p in _meeting(values, spent, free, half)]
        if not pairs:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        near = np.bitwise_count(values[a] ^ values[b]) <= distance
        return pd.DataFrame({"a": values[a[near]].view(np.int64),
                             "b": values[b[near]].view(np.int64)})

    leads = F.explode(F.array(*[
        F.shiftrightunsigned("fingerprint", free).bitwiseXOR(F.lit(m).cast("long"))
        for m in _flips(lead, half)]))
    return (distinct.select("fingerprint", leads.alias("lead"))
            .groupBy("lead").applyInPandas(meet, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int, distance: int, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents joined by fingerprints at most `distance` bits apart, directly or in chains.

    Returns one row per document: doc_id, fingerprint (signed 64-bit) and component_id (the
    smallest doc_id reachable, itself included). Null texts count as empty; texts without
    words have fingerprint 0 and are linked like any other. Rows without an id are left
    out; a repeated id gives a row each time.
    """
    marked = written(fingerprints(docs, words, seed, id_col, text_col), "simhash")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                       "simhash")
    links = written(linked_fingerprints(distinct, distance), "simhash")
    ends = (links.join(distinct.withColumnRenamed("first", "src"), links["a"] == F.col("fingerprint"))
            .select("src", "b")
            .join(distinct.withColumnRenamed("first", "dst"), F.col("b") == F.col("fingerprint"))
            .select("src", "dst"))
    groups = connected_components(ends)
    components = (distinct.join(groups, distinct["first"] == groups["node"], "left")
                  .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
