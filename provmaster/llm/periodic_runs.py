"""Stretches of a text that repeat one sequence of words, found with multi-scale minimizers.

A run is a stretch of consecutive words in which words `period` apart are the same, which
no neighbouring word extends, and which holds its smallest period at least three times.
Template loops, stuck generators and pasted lists leave such runs behind.

Periods of up to eight words are found by comparing every word with the one `period` later.
Longer ones are searched in scales, each half as long again as the one before. At a scale,
every stretch of words as long as the scale's longest period is hashed, and the stretch with
the smallest hash in each window is its minimizer. Inside a run, windows one period apart are
equal, so their minimizers are too, and none equal to them lies between. Neighbours of equal
hash therefore name every run of that scale; each proposal is then extended word by word, so
what is reported rests on the words and not on the hashes.

All documents of a batch are searched at once; a long scale only looks at long documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import byte_view

REPEATS = 3                 # how often a run holds its period, at least
SCANNED_PERIODS = 8         # periods found by direct comparison
BATCH_BYTES = 1 << 21
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOW = np.uint64(0xFFFFFFFF)

Run = tuple[int, int, int]  # start, length, period


def _joined(hashes: np.ndarray, offset: int) -> np.ndarray:
    """Hashes of each stretch together with the one `offset` words later."""
    out = hashes.copy()
    if offset:
        mixed = hashes[:-offset] * _A + hashes[offset:]
        mixed ^= mixed >> np.uint64(29)
        mixed *= _B
        out[:-offset] = mixed ^ mixed >> np.uint64(32)
    return out


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Where the smallest hash of each window lies, the leftmost of equal ones."""
    place = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        place = np.minimum(place[:-span], place[span:])
        span *= 2
    if window > span:
        place = np.minimum(place[:span - window], place[window - span:])
    place = (place & _LOW).astype(np.int64)
    return place[np.flatnonzero(np.diff(place, prepend=-1))]


def _proposals(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run with a longer period may lie.

    `words` are numbers that are equal for equal words, and `sizes` is the length of the
    document at each of them.
    """
    codes = np.random.default_rng().integers(0, 2**64, int(words.max()) + 1, np.uint64)
    hashes, at = codes[words], np.arange(len(words))
    found, length, shortest = [np.zeros((2, 0), np.int64)], 1, SCANNED_PERIODS + 1
    while True:
        long_enough = sizes[at] >= REPEATS * shortest
        hashes, at = hashes[long_enough], at[long_enough]
        if not len(at):
            return tuple(np.concatenate(found, axis=1))
        longest = shortest * 3 // 2
        while 2 * length <= longest:
            hashes = _joined(hashes, length)
            length *= 2
        stretches = _joined(hashes, longest - length)
        place = _minimizers(stretches, 2 * shortest - longest + 1)
        place = place[np.argsort(stretches[place], kind="stable")]
        equal = stretches[place[1:]] == stretches[place[:-1]]
        periods = at[place[1:]] - at[place[:-1]]
        fits = equal & (periods >= shortest) & (periods <= longest)
        found.append(np.stack([at[place[:-1]][fits], periods[fits]]))
        shortest = longest + 1


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of `a` and `b`, of equal length, are the same."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run's period has no divisor that is a period too."""
    unit, rest, factor = words[start:start + period], period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shift = start + period // factor
            if np.array_equal(unit, words[shift:shift + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def find_runs(words: np.ndarray, sizes: np.ndarray, shortest: int) -> list[Run]:
    """All runs of `shortest` words or more in documents laid end to end.

    Each document ends in a number of its own, which `sizes` counts to it, so that no run
    reaches into the next one.
    """
    found = []
    for period in range(1, min(SCANNED_PERIODS, len(words) - 1) + 1):
        same = (words[period:] == words[:-period]).astype(np.int8)
        edges = np.flatnonzero(np.diff(same, prepend=0, append=0))
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(shortest, REPEATS * period)
        found += [(start, length, period) for start, length in
                  zip(edges[::2][long_enough].tolist(), lengths[long_enough].tolist())]
    at, periods = _proposals(words, sizes)
    keys = np.unique(periods * len(words) + at)
    i = 0
    while i < len(keys):
        period, place = divmod(int(keys[i]), len(words))
        start = place - _agreeing(words[:place][::-1], words[period:place + period][::-1])
        end = place + _agreeing(words[place:-period], words[place + period:])
        if end - start + period >= max(shortest, REPEATS * period):
            found.append((start, end - start + period, period))
        # Proposals further on in this stretch name the same run.
        i = max(i + 1, int(np.searchsorted(keys, period * len(words) + end)))
    return sorted(run for run in found if _smallest(words, run[0], run[2]))


def _strongest(runs: list[Run]) -> Run | None:
    """The run holding its period most often; ties go to the first, then the shorter period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)),
                    ("strongest", _RUN), ("text", pa.string())])


def _search(batch: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    texts = [text.split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
    counts = np.array([len(words) for words in texts])
    ends = np.cumsum(counts + 1)
    starts = ends - counts - 1
    numbers = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    words = np.empty(ends[-1], np.int64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    words[inside] = numbers.indices.to_numpy()
    words[ends - 1] = len(numbers.dictionary) + np.arange(len(texts))
    runs = [[] for _ in texts]
    for start, length, period in find_runs(words, np.repeat(counts, counts + 1), shortest):
        doc = int(np.searchsorted(ends, start, "right"))
        runs[doc].append((start - int(starts[doc]), length, period))
    kept = []
    for own, found in zip(texts, runs):
        if found:
            stays = np.ones(len(own), bool)
            for start, length, period in found:
                stays[start + period:start + length] = False
            own = compress(own, stays.tolist())
        kept.append(b" ".join(own).decode())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(counts, pa.int64()),
         pa.array([[dict(zip(_RUN.names, run)) for run in own] for own in runs], pa.list_(_RUN)),
         pa.array([dict(zip(_RUN.names, best)) if (best := _strongest(own)) else None
                   for own in runs], _RUN),
         pa.array(kept, pa.string())], schema=_FOUND)


def collapse_runs(docs: DataFrame, shortest: int = 24, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find every run of `shortest` words or more and keep only its first period.

    Words are what ASCII white space separates, numbered from 0, and compared exactly.
    Returns one row per row of `docs`: doc_id, n_words, runs (start, length and smallest
    period, by start and period), strongest (the run with the greatest length in periods, ties
    to the first; null without runs) and text: the words left, joined by single spaces. A word
    goes if any run holds it after that run's first period. Null texts count as empty; null
    ids and repeated rows are kept. Other columns are dropped.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ends = byte_view(batch.column("text"))
            at = 0
            while at < batch.num_rows:
                upto = int(np.searchsorted(ends, ends[at] + BATCH_BYTES, "right")) - 1
                part = batch.slice(at, max(1, upto - at))
                yield _search(part, shortest)
                at += part.num_rows

    run = "struct<start: long, length: long, period: long>"
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).mapInArrow(search, f"doc_id long, n_words long, runs array<{run}>, strongest {run}, text string")
