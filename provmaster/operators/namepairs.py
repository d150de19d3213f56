"""Pairs of similar names within blocks, such as postal areas, whatever the size of a block.

Each side's names are gathered into tiles, a block having as many as its size asks for. Tiles of
one block meet in a join, and every pair of tiles is compared by itself, so a dense block is
spread over many tasks and a task holds two tiles. Scores are exact (`functions.similarity`).
With a threshold, names are compared in full only if their letters allow it: each insert or
delete changes the count of one character, so names whose counts differ too much can't reach it.
The counts of many names are checked against each other by one matrix product, because in a dense
area nearly all pairs end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provmaster.functions.similarity import ALPHABET

TILE_NAMES = 16_384
_AT_ONCE = 8_192  # pairs compared in one go, so that their state stays in the processor's cache
_ROWS, _COLUMNS = 256, 2_048  # names whose letters are checked in one go against up to _COLUMNS others
_END = len(ALPHABET)
_CODES = np.full(256, _END)
_CODES[list(ALPHABET.encode())] = np.arange(_END)
# Occurrences of each character that the 128 bits of a name's letter counts tell apart.
_KEPT = np.array([5 if c in "AEILNORST" else 1 if c.isdigit() else 3 for c in ALPHABET] + [0])
_FIRST_BIT = np.cumsum(_KEPT) - _KEPT


class _Names:
    """The names of a tile, shortest first, as arrays."""

    def __init__(self, tile: pa.StructArray):
        words = tile.field("words").cast(pa.large_binary())
        order = np.argsort(pc.binary_length(words).to_numpy(zero_copy_only=False), kind="stable")
        self.ids = tile.field("id").take(pa.array(order))
        words = words.take(pa.array(order))
        self.length = pc.binary_length(words).to_numpy(zero_copy_only=False)
        n, ends = len(order), np.cumsum(self.length)
        text = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        owner = np.repeat(np.arange(n), self.length)
        self.codes = np.full((int(self.length.max(initial=0)), n), _END)
        self.codes[np.arange(len(text)) - (ends - self.length)[owner], owner] = _CODES[text]

    def _characters(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per position: the names that reach it and their characters there."""
        for position, code in enumerate(self.codes):
            first = np.searchsorted(self.length, position, "right")
            yield position, np.arange(first, len(code)), code[first:]

    def masks(self) -> np.ndarray:
        """Per 64 positions, name and character: the bits of the positions that hold it."""
        out = np.zeros((max(1, -(-len(self.codes) // 64)), len(self.length), _END + 1), np.uint64)
        for position, names, code in self._characters():
            out[position // 64, names, code] |= np.uint64(1 << position % 64)
        out[:, :, _END] = 0
        return out

    def letters(self) -> np.ndarray:
        """128 zeros and ones per name; two names differ in at most as many as their distance."""
        out = np.zeros((len(self.length), 128), np.float32)
        seen = np.zeros((len(self.length), _END + 1), np.int64)
        for _, names, code in self._characters():
            before = seen[names, code]
            new = before < _KEPT[code]
            out[names[new], (_FIRST_BIT[code] + before)[new]] = 1
            seen[names, code] = before + 1
        return out


def _common(masks: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Longest common subsequence of names and `texts`, which hold places in the names' `masks`."""
    left = np.full((len(masks), texts.shape[1]), ~np.uint64(0))
    for codes in texts:
        carry = None
        for mask, v in zip(masks, left):
            hit = mask.take(codes)
            hit &= v
            added = v + hit
            if len(masks) > 1:
                over = added < v
                if carry is not None:
                    added += carry
                    over |= added < carry
                carry = over.astype(np.uint64)
            v -= hit
            v |= added
    # Positions past a name's end are in no mask, so their bits stay set.
    return np.bitwise_count(~left).sum(axis=0, dtype=np.int64)


def _scores(a: _Names, b: _Names) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per name of `a`: its place, places in `b`, and the scores of the names there."""
    masks = a.masks()
    for i, length in enumerate(a.length.tolist()):
        own = masks[:max(1, -(-length // 64)), i]
        for start in range(0, len(b.length), _AT_ONCE):
            places = np.arange(start, min(len(b.length), start + _AT_ONCE))
            texts = b.codes[:b.length[places[-1]], start:start + len(places)]
            yield i, places, 200 * _common(own, texts) / np.maximum(length + b.length[places], 1)


def _near(a: _Names, b: _Names, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in `a` and `b` of names scoring at least `threshold`, and their scores, by place in `a`."""
    masks = a.masks()
    share = (100.0 - threshold) / 100.0
    letters = [names.letters() for names in (a, b)]
    # Letters in common, less half of those that both names have beyond what their lengths allow.
    spare = [((names.length * share - own.sum(axis=1)) / 2)[:, None].astype(np.float32)
             for names, own in zip((a, b), letters)]
    rows = np.hstack([letters[0], spare[0], np.ones_like(spare[0])])
    columns = np.hstack([letters[1], np.ones_like(spare[1]), spare[1]])
    for top in range(0, len(rows), _ROWS):
        part = a.length[top:top + _ROWS]
        first, last = 0, len(columns)
        if threshold > 0:
            first = np.searchsorted(b.length, part[0] * threshold / (200.0 - threshold) - 1e-6)
            last = np.searchsorted(b.length, part[-1] * (200.0 - threshold) / threshold + 1e-6, "right")
        for start in range(first, last, _COLUMNS):
            likely = rows[top:top + _ROWS] @ columns[start:min(last, start + _COLUMNS)].T >= -1e-3
            found = np.flatnonzero(likely)
            for some in range(0, len(found), _AT_ONCE):
                i, j = np.divmod(found[some:some + _AT_ONCE], likely.shape[1])
                i, j = i + top, j + start
                own = masks[:max(1, -(-int(a.length[i[-1]]) // 64))]
                texts = b.codes[:b.length[j].max(), j] + i * (_END + 1)
                score = 200 * _common(own.reshape(len(own), -1), texts) / np.maximum(a.length[i] + b.length[j], 1)
                good = score >= threshold
                yield i[good], j[good], score[good]


def _best(i: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Which scores are among the `best` of their `i`, which ascends; equal scores all are."""
    first, last = (np.searchsorted(i, i, side) for side in ("left", "right"))
    return score >= score[np.lexsort((-score, i))][np.minimum(first + best, last) - 1]


def _pairs(a: _Names, b: _Names, threshold: float | None, best: int | None) -> Iterator[tuple]:
    """Places in `a` and `b` with their scores, in parts of bounded size."""
    parts, held = [], 0
    found = (((np.full(len(places), i), places, score) for i, places, score in _scores(a, b))
             if threshold is None else _near(a, b, threshold))
    for i, places, score in found:
        if best is not None and len(score) > best:
            # Equal scores all stay, for the caller to choose among.
            good = (score >= np.partition(score, -best)[-best] if threshold is None else _best(i, score, best))
            i, places, score = i[good], places[good], score[good]
        parts.append((i, places, score))
        held += len(places)
        if held > 1 << 18:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, held = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*parts)))


def name_tiles(names: DataFrame, side: str, most: int = 1 << 20, size: int = TILE_NAMES) -> DataFrame:
    """Names (block, id, words) gathered as block, `side`_salt and `side`, an array of (id, words).

    A block has up to `most` tiles, of about `size` names.
    """
    tiles = F.least(F.lit(most), F.ceil(F.col("n") / size))
    counts = names.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select("block", tiles.alias("_tiles"))
    return (names.join(F.broadcast(counts), "block")
            .groupBy("block", F.pmod(F.xxhash64("id"), "_tiles").alias(f"{side}_salt"))
            .agg(F.collect_list(F.struct("id", "words")).alias(side)))


def _dealt(tiles: DataFrame) -> DataFrame:
    """The pairs of tiles spread over all tasks.

    A number of partitions keeps Spark from joining them by size: the work is in the comparing.
    """
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(tasks, "block", "a_salt", "b_salt").select("a", "b")


def compared(tiles: DataFrame, threshold: float | None = None, best: int | None = None,
             counts: bool = False) -> DataFrame:
    """Scores of the names in each row's tiles `a` and `b`: a_id, b_id and match_score.

    Only scores of at least `threshold` are returned, if given, and of each name of `a` only the
    `best` ones within a tile, equal ones included. With `counts`, returns match_score and n, the
    pairs that have it in a pair of tiles.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (_Names(batch.column(side)[row].values) for side in ("a", "b"))
                for i, j, score in _pairs(a, b, threshold, best):
                    if counts:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x) for x in np.unique(score, return_counts=True)], ["match_score", "n"])
                    else:
                        yield pa.RecordBatch.from_arrays(
                            [a.ids.take(pa.array(i)), b.ids.take(pa.array(j)), pa.array(score)],
                            ["a_id", "b_id", "match_score"])

    kind = lambda side: tiles.schema[side].dataType.elementType["id"].dataType
    schema = (T.StructType().add("match_score", "double").add("n", "long") if counts else
              T.StructType().add("a_id", kind("a")).add("b_id", kind("b")).add("match_score", "double"))
    return _dealt(tiles).mapInArrow(compare, schema)


def _coded(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of two arrays as numbers that are equal where the values are; -1 for null."""
    codes = pa.concat_arrays([a, b]).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return codes[:len(a)].astype(np.int64), codes[len(a):].astype(np.int64)


def _evidence(a: _Names, b: _Names, same: list[str]) -> Iterator[tuple]:
    """Per name of `a` and kind of evidence: places in `a` and `b`, pairs, and the evidence itself."""
    fields = [_coded(a.ids.field(c), b.ids.field(c)) for c in same]
    tokens = [names.ids.field("tokens") for names in (a, b)]
    owner_a, owner_b = (pc.list_parent_indices(t).to_numpy() for t in tokens)
    words_a, words_b = _coded(*map(pc.list_flatten, tokens))
    size_a, size_b = np.bincount(owner_a, minlength=len(a.ids)), np.bincount(owner_b, minlength=len(b.ids))
    ends_a, by_word = np.cumsum(size_a), np.argsort(words_b, kind="stable")
    holders = owner_b[by_word]
    first, last = (np.searchsorted(words_b[by_word], words_a, side) for side in ("left", "right"))
    apart = a.ids.field("apart").to_pylist()
    named = pc.list_flatten(tokens[0]).to_pylist()
    place = pc.rank(b.ids.field("npi"), tiebreaker="first").to_numpy().astype(np.int64) - 1
    in_order, done = np.argsort(place), -1
    for i, places, score in _scores(a, b):
        if i != done:
            done, shared, met = i, np.zeros(len(b.ids), np.int64), np.zeros(len(b.ids), bool)
            for w in range(ends_a[i] - size_a[i], ends_a[i]):
                shared[holders[first[w]:last[w]]] += 1
                if named[w] == apart[i]:
                    met[holders[first[w]:last[w]]] = True
            # 0 if either side lacks the value, 1 if they differ, 2 if they are equal
            agree = [np.where((x[i] < 0) | (y < 0), 0, 1 + (x[i] == y)) for x, y in fields]
            scores = np.zeros(len(b.ids))
        scores[places] = score
        kind = np.unique(score, return_inverse=True)[1].astype(np.int64)
        for part in (shared, size_b, *agree):
            kind = kind * (int(part.max()) + 1) + part[places]
        # Ordered by kind, then npi, so that a kind's first pair has its smallest npi.
        kind = np.sort((kind * len(place) + place[places])[~met[places]])
        starts = np.flatnonzero(np.diff(kind // len(place), prepend=-1))
        j = in_order[kind[starts] % len(place)]
        yield (np.full(len(j), i), j, np.diff(starts, append=len(kind)), scores[j],
               shared[j] / np.maximum(np.minimum(size_a[i], size_b[j]), 1),
               shared[j] / np.maximum(size_a[i] + size_b[j] - shared[j], 1), *[part[j] for part in agree])


def evidence(tiles: DataFrame, same: list[str]) -> DataFrame:
    """What speaks for the pairs of each row's tiles, counted instead of listed.

    Ids of `a` hold ccn and apart, a word whose holders in `b` are left out; ids of `b` hold npi.
    Both hold tokens, the distinct words of the name, and the columns `same`. Returns for each ccn
    and kind of evidence: ccn, the smallest npi, n (pairs), match_score, contained (share of the
    shorter name's words found in the other), shared_words (overlap of both word sets) and, for
    each column of `same`, whether it is equal, NULL if either side lacks it. A kind may be
    counted in several rows.
    """
    columns = ["ccn", "npi", "n", "match_score", "contained", "shared_words", *same]

    def counted(a: _Names, b: _Names, parts: list[tuple]) -> pa.RecordBatch:
        i, j, *numbers = map(np.concatenate, zip(*parts))
        agree = [pa.array(x == 2, mask=x == 0) for x in numbers[4:]]
        return pa.RecordBatch.from_arrays(
            [a.ids.field("ccn").take(pa.array(i)), b.ids.field("npi").take(pa.array(j)),
             *map(pa.array, numbers[:4]), *agree], columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (_Names(batch.column(side)[row].values) for side in ("a", "b"))
                parts, held = [], 0
                for part in _evidence(a, b, same):
                    parts.append(part)
                    held += len(part[0])
                    if held > 1 << 16:
                        yield counted(a, b, parts)
                        parts, held = [], 0
                if held:
                    yield counted(a, b, parts)

    schema = ("ccn string, npi string, n long, match_score double, contained double, shared_words double"
              + "".join(f", `{c}` boolean" for c in same))
    return _dealt(tiles).mapInArrow(compare, schema)
