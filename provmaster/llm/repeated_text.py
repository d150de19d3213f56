"""Repeated passages across documents, by a depth-limited radix sort of text suffixes.

A passage repeats when a window of `WINDOW` bytes also starts in another document. Suffixes
need ordering only through that depth, and most are told apart by their first digit, so the
sort runs in most-significant-digit passes that carry only what is still undecided:

1. The first digit of a window is its anchor: the 20-byte string with the smallest hash
   inside it. Equal windows hold equal anchors at equal places, and neighbouring windows
   mostly share theirs, so one anchor in about sixteen bytes stands for all windows. Anchors
   found in one document only are finished. An anchor whose whole surroundings (every
   window that holds it) also stand in an earlier document is finished too: its windows are
   repeats, and as sources they add nothing to that earlier document.
2. The remaining windows are compared by their full bytes, each only with those sharing its
   first digit. Equal groups are exactly the repeated windows.

Surroundings are compared by fingerprints with keys drawn anew for every run. Whatever the
texts, two different surroundings get the same fingerprint with probability 2^-64, and no text
can be made to collide, because its writer doesn't know the keys.

Both passes are grouped by hashes of the anchor. Documents are grouped in blocks of bounded
size and meet the answers for their windows there; texts are shuffled once for both uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import byte_view, one_row_per_id, return_memory, text_bytes, with_text, written

WINDOW, ANCHOR = 50, 20
SPREAD = WINDOW - ANCHOR          # places of an anchor in a window, less one
AROUND = WINDOW + SPREAD          # bytes of all windows holding an anchor
BLOCK_BYTES = 2 << 20
CHUNK_BYTES = 2 << 20
HASHED_AT_ONCE = 1 << 16          # positions whose hashes are held at a time
DIGIT_BITS = 3                    # of a window's hash, sorted at a time
_A, _B, _C = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_ROUTING = np.uint64((1 << 28) - 1)  # bits of an anchor's hash that choose its bucket


def _deltas(values: np.ndarray) -> bytes:
    """Integers as differences, byte plane by byte plane, which the shuffle compresses well."""
    steps = np.diff(values.astype("<i8"), prepend=0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _undeltas(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view("<i8"))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; `data` ends in 8 spare bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _hashed(words: np.ndarray, at, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each position of `at` (a slice or indices)."""
    total = None
    for step in [*range(0, length - 8, 8), length - 8]:
        if isinstance(at, slice):
            word = words[at.start + step:at.stop + step]
        else:
            word = words[at + step]
        total = word * _A if total is None else (total ^ word) * _B
        total ^= total >> np.uint64(29)
    return total * _C


def fingerprint_keys() -> np.ndarray:
    """Random keys of one run's fingerprints: two rows, a number for each half of a word."""
    return np.random.default_rng().integers(0, 2**64, (2, 2 * AROUND // 8 + 2), np.uint64)


def _fingerprints(words: np.ndarray, at: np.ndarray, more, keys: np.ndarray) -> np.ndarray:
    """Fingerprints of the `AROUND` bytes from each position and a number below 2^32 of its own.

    Each half is the high half of a sum of 32-bit digits times random keys, which makes any two
    different inputs equally likely to give any pair of values.
    """
    high = np.uint64(32)
    halves = []
    for key in keys:
        total = key[-1] + key[-2] * more
        for i, step in enumerate(range(0, AROUND, 8)):
            word = words[at + step]
            total = total + key[2 * i] * (word >> high) + key[2 * i + 1] * (word & np.uint64(0xFFFFFFFF))
        halves.append(total >> high)
    return halves[0] << high | halves[1]


class Texts:
    """Several documents' bytes in one buffer, with the anchor of every window."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        """`starts` holds where each document starts, and at last where the data ends."""
        return_memory()
        self.starts, self.size = starts, int(starts[-1])
        self.data = np.concatenate([data, np.zeros(AROUND + 8, np.uint8)])
        self.words = _words(self.data)
        self.anchor_of = np.empty(self.size, np.uint32)
        for begin in range(0, self.size, HASHED_AT_ONCE):
            end = min(begin + HASHED_AT_ONCE, self.size)
            self.anchor_of[begin:end] = self._smallest(begin, end)
        # Windows that would reach into the next document don't count.
        edges = np.zeros(self.size + 1, np.int32)
        np.add.at(edges, np.maximum(starts[1:] - WINDOW + 1, starts[:-1]), 1)
        np.add.at(edges, starts[1:], -1)
        self.whole = np.cumsum(edges[:-1], dtype=np.int32) == 0

    def _smallest(self, begin: int, end: int) -> np.ndarray:
        """Where the smallest hash of each window lies, the leftmost of equal ones."""
        place = self.hashes(slice(begin, end + SPREAD)) & ~np.uint64(0xFFFFFFFF)
        place |= np.arange(begin, end + SPREAD, dtype=np.uint64)
        span = 1
        while 2 * span <= SPREAD + 1:
            place = np.minimum(place[:-span], place[span:])
            span *= 2
        rest = SPREAD + 1 - span
        place = np.minimum(place[:len(place) - rest], place[rest:])
        return place & np.uint64(0xFFFFFFFF)

    def hashes(self, at) -> np.ndarray:
        """Hashes of the anchors at the given positions (a slice or indices)."""
        return _hashed(self.words, at, ANCHOR)

    def anchors(self) -> np.ndarray:
        found = self.anchor_of[self.whole].astype(np.int64)
        return found[np.flatnonzero(np.diff(found, prepend=-1))] if len(found) else found

    def surroundings(self, anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Fingerprint of all windows holding each anchor; bytes of other documents count as 0."""
        doc = np.searchsorted(self.starts, anchors, "right") - 1
        low, high = self.starts[doc], self.starts[doc + 1]
        inner = (anchors - SPREAD >= low) & (anchors + WINDOW <= high)
        out = np.empty(len(anchors), np.uint64)
        out[inner] = _fingerprints(self.words, anchors[inner] - SPREAD, 0, keys)
        edge = np.flatnonzero(~inner)
        if len(edge):
            at = anchors[edge, None] - SPREAD + np.arange(AROUND)
            own = (at >= low[edge, None]) & (at < high[edge, None])
            cut = np.where(own, self.data[np.where(own, at, 0)], 0).astype(np.uint8)
            flat = np.concatenate([cut.ravel(), np.zeros(8, np.uint8)])
            # How much is cut on each side tells the end of a text from bytes that are 0.
            cuts = np.argmax(own, 1) * AROUND + np.argmax(own[:, ::-1], 1) + 1
            out[edge] = _fingerprints(_words(flat), np.arange(len(edge)) * AROUND,
                                      cuts.astype(np.uint64), keys)
        return out


def _grouped(groups: np.ndarray):
    """Each group number present, with the indices of its members, in order."""
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(groups[part[0]]), part


def _smallest_per_run(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For sorted groups starting where `new` is set: the smallest value of each's group."""
    starts = np.flatnonzero(new)
    return np.repeat(np.minimum.reduceat(values, starts), np.diff(np.append(starts, len(values))))


def _first_digits(docs: DataFrame, buckets: int, keys: np.ndarray) -> DataFrame:
    """Anchors of all texts by bucket: where they stand, and two hashes of each.

    Half of the anchor's own hash is enough: anchors taken for equal only have their windows
    compared. The surroundings' fingerprint decides what is removed.
    """
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()),
                        ("anchors", pa.binary()), ("around", pa.binary()), ("at", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for _, own in _grouped(offsets[:-1] // CHUNK_BYTES):
                a, b = own[0], own[-1] + 1
                texts = Texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                at = texts.anchors()
                if not len(at):
                    continue
                hashes = texts.hashes(at)
                anchors, around = (hashes >> np.uint64(32)).astype("<u4"), texts.surroundings(at, keys)
                doc = np.searchsorted(texts.starts, at, "right") - 1
                rows = []
                for bucket, part in _grouped((hashes & _ROUTING).astype(np.int64) % buckets):
                    there, first = np.unique(doc[part], return_index=True)
                    rows.append((bucket, _deltas(ids[a:b][there]), _deltas(first),
                                 anchors[part].tobytes(), around[part].tobytes(),
                                 _deltas(at[part] - texts.starts[doc[part]])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.mapInArrow(read, "bucket int, ids binary, starts binary, anchors binary, "
                                 "around binary, at binary")


def _decide_first(rows: pd.DataFrame, blocks: int) -> pd.DataFrame:
    """Anchors of one bucket that stand in several documents, by block of documents."""
    return_memory()
    anchors = np.frombuffer(b"".join(rows["anchors"]), "<u4")
    around = np.frombuffer(b"".join(rows["around"]), "<u8")
    at = np.concatenate([_undeltas(v) for v in rows["at"]])
    docs = np.concatenate([
        np.repeat(_undeltas(ids), np.diff(np.append(_undeltas(starts), len(own) // 4)))
        for ids, starts, own in zip(rows["ids"], rows["starts"], rows["anchors"])])
    order = np.lexsort((around, anchors))
    docs, anchors, around, at = docs[order], anchors[order], around[order], at[order]
    new_anchor = np.diff(anchors, prepend=~anchors[:1]) != 0
    first = _smallest_per_run(new_anchor, docs)
    last = -_smallest_per_run(new_anchor, -docs)
    new_around = new_anchor | (np.diff(around, prepend=~around[:1]) != 0)
    covered = _smallest_per_run(new_around, docs) < docs
    open_ = np.flatnonzero(first < last)
    open_ = open_[np.lexsort((at[open_], docs[open_]))]
    out = [(block, _deltas(docs[open_[p]]), _deltas(at[open_[p]]), covered[open_[p]].tobytes())
           for block, p in _grouped(docs[open_] % blocks)]
    return pd.DataFrame(out, columns=["block", "ids", "at", "covered"])


class _Block:
    """A block's documents in id order, addressed by (document, place)."""

    def __init__(self, docs: pa.Table):
        return_memory()
        docs = docs.sort_by("doc_id").combine_chunks()
        self.ids = docs["doc_id"].to_numpy()
        column = docs["text"].combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0)
        self.data, self.starts = byte_view(column)

    def places(self, ids: bytes, at: bytes) -> np.ndarray:
        return self.starts[np.searchsorted(self.ids, _undeltas(ids))] + _undeltas(at)

    def first_answers(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Places of this block's repeated anchors, and which have covered surroundings."""
        at, covered = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for row in rows.select(["ids", "at", "covered"]).to_pylist():
            at.append(self.places(row["ids"], row["at"]))
            covered.append(np.frombuffer(row["covered"], bool))
        return np.concatenate(at), np.concatenate(covered)


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in any of the half-open intervals."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


_WINDOWS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("at", pa.binary()),
                      ("counts", pa.binary()), ("text", pa.binary())])


def _undecided_windows(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Windows the first digit leaves open, as runs sharing an anchor, with their bytes."""
    if not docs.num_rows or not answers.num_rows:
        return _WINDOWS.empty_table()
    block = _Block(docs)
    texts = Texts(block.data, block.starts)
    anchors, covered = block.first_answers(answers)
    repeated = np.zeros(texts.size + WINDOW, bool)
    repeated[anchors] = True
    done = anchors[covered]
    decided = _marked(texts.size, np.maximum(done - SPREAD, 0), done + 1)
    open_ = np.flatnonzero(texts.whole & repeated[texts.anchor_of] & ~decided)
    if not len(open_):
        return _WINDOWS.empty_table()
    anchor = texts.anchor_of[open_].astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    start = open_[first]
    count = open_[np.append(first[1:], len(open_)) - 1] - start + 1
    doc = np.searchsorted(texts.starts, start, "right") - 1
    rows = []
    groups = (texts.hashes(anchor[first]) >> np.uint64(20)).astype(np.int64) % buckets
    for bucket, part in _grouped(groups):
        sizes = count[part] + WINDOW - 1
        ends = np.cumsum(sizes)
        bytes_at = np.arange(ends[-1]) + np.repeat(start[part] - (ends - sizes), sizes)
        rows.append((bucket, _deltas(block.ids[doc[part]]),
                     _deltas(start[part] - texts.starts[doc[part]]),
                     count[part].astype(np.uint8).tobytes(),
                     zstandard.compress(texts.data[bytes_at].tobytes(), 1)))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WINDOWS)],
                                schema=_WINDOWS)


def _same_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the windows from each position of `a` and `b` hold the same bytes."""
    same = np.ones(len(a), bool)
    for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        same &= words[a + step] == words[b + step]
    return same


def _in_groups(words: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of windows with equal ones side by side, and where each group of equals starts.

    Sorting by hash brings equal windows together, and neighbours are compared by their bytes.
    Should different windows share a hash, those of that hash are sorted by successive bytes.
    """
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = ~_same_bytes(words, at[order[1:]], at[order[:-1]])
    ranked = hashes[order]
    mixed = np.unique(ranked[1:][new[1:] & (ranked[1:] == ranked[:-1])])
    for value in mixed:
        a, b = np.searchsorted(ranked, value), np.searchsorted(ranked, value, "right")
        own = order[a:b]
        digits = [words[at[own] + step] for step in (WINDOW - 8, *range(0, WINDOW - 8, 8))]
        order[a:b] = own = own[np.lexsort(digits)]
        new[a + 1:b] = ~_same_bytes(words, at[own[1:]], at[own[:-1]])
    return order, new


def _decide_windows(rows: pd.DataFrame, blocks: int) -> pd.DataFrame:
    """Windows of one bucket whose bytes also start in an earlier document, as bit masks.

    Windows are sorted one leading digit of their hash at a time.
    """
    return_memory()
    ids = np.concatenate([_undeltas(v) for v in rows["ids"]])
    at = np.concatenate([_undeltas(v) for v in rows["at"]])
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).astype(np.int64)
    words = _words(np.frombuffer(b"".join(map(zstandard.decompress, rows["text"])) + bytes(8), np.uint8))
    run = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    nth = (np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint8)
    begins = np.cumsum(counts + WINDOW - 1) - (counts + WINDOW - 1)
    hashes = np.empty(len(run), np.uint64)
    for a in range(0, len(run), HASHED_AT_ONCE):
        part = slice(a, a + HASHED_AT_ONCE)
        hashes[part] = _hashed(words, begins[run[part]] + nth[part], WINDOW)
    masks = np.zeros(len(counts), np.int64)
    for digit in range(1 << DIGIT_BITS):
        part = np.flatnonzero(hashes >> np.uint64(64 - DIGIT_BITS) == digit)
        order, new = _in_groups(words, begins[run[part]] + nth[part], hashes[part])
        part = part[order]
        docs = ids[run[part]]
        again = part[_smallest_per_run(new, docs) < docs] if len(part) else part
        np.add.at(masks, run[again], np.int64(1) << nth[again].astype(np.int64))
    found = np.flatnonzero(masks)
    found = found[np.lexsort((at[found], ids[found]))]
    out = [(block, _deltas(ids[found[p]]), _deltas(at[found[p]]), masks[found[p]].astype("<u4").tobytes())
           for block, p in _grouped(ids[found] % blocks)]
    return pd.DataFrame(out, columns=["block", "ids", "at", "masks"])


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                   ("span_starts", pa.list_(pa.int64())), ("span_ends", pa.list_(pa.int64()))])


def _without_repeats(docs: pa.Table, answers: pa.Table, whole_characters: bool) -> pa.Table:
    """A block's documents less the bytes of their repeated windows."""
    if not docs.num_rows:
        return _KEPT.empty_table()
    block = _Block(docs)
    size = int(block.starts[-1])
    first = answers.filter(pa.compute.is_valid(answers["covered"]))
    anchors, covered = block.first_answers(first)
    anchors = anchors[covered]
    doc = np.searchsorted(block.starts, anchors, "right") - 1
    starts = [np.maximum(anchors - SPREAD, block.starts[doc])]
    ends = [np.minimum(anchors + WINDOW, block.starts[doc + 1])]
    for row in answers.filter(pa.compute.is_valid(answers["masks"])).to_pylist():
        masks = np.frombuffer(row["masks"], "<u4")
        run, nth = np.nonzero(masks[:, None] >> np.arange(SPREAD + 1, dtype=np.uint32) & 1)
        at = block.places(row["ids"], row["at"])[run] + nth
        starts.append(at)
        ends.append(at + WINDOW)
    removed = _marked(size, np.concatenate(starts), np.concatenate(ends))
    rows = []
    for i, doc_id in enumerate(block.ids.tolist()):
        text = block.data[block.starts[i]:block.starts[i + 1]]
        gone = removed[block.starts[i]:block.starts[i + 1]]
        if whole_characters and gone.any():
            letter = np.cumsum((text & 0xC0) != 0x80)
            kept_part = np.zeros(letter[-1] + 1, bool)
            kept_part[letter[~gone]] = True
            gone = ~kept_part[letter]
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
        rows.append((doc_id, len(text), text[~gone].tobytes() if len(edges) else text.tobytes(),
                     edges[::2], edges[1::2]))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _KEPT)],
                                schema=_KEPT)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in an earlier document.

    Earlier means a smaller id; strings are judged on the given texts, not on what is left,
    and never cross documents. Returns one row per document: doc_id, n_bytes, kept (binary:
    the remaining bytes), span_starts and span_ends (byte positions of the removed runs).
    With `whole_characters`, characters removed only in part are kept, so `kept` is valid
    UTF-8. Null texts count as empty. Rows without an id are left out; of rows repeating an
    id, the one with the smallest text is used.
    """
    docs = one_row_per_id(with_text(docs, id_col, text_col))
    total = text_bytes(docs)
    blocks = 1 + total // BLOCK_BYTES
    buckets = 1 + total // (8 * BLOCK_BYTES)
    first = written(
        _first_digits(docs, buckets, fingerprint_keys()).groupBy("bucket").applyInPandas(
            lambda rows: _decide_first(rows, blocks),
            "block long, ids binary, at binary, covered binary"), "repeated-text")
    by_block = docs.withColumn("block", F.pmod("doc_id", F.lit(blocks))).groupBy("block")
    second = (by_block.cogroup(first.groupBy("block"))
              .applyInArrow(lambda d, a: _undecided_windows(d, a, buckets),
                            "bucket int, ids binary, at binary, counts binary, text binary")
              .groupBy("bucket").applyInPandas(
                  lambda rows: _decide_windows(rows, blocks),
                  "block long, ids binary, at binary, masks binary"))
    answers = first.unionByName(second, allowMissingColumns=True)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        lambda d, a: _without_repeats(d, a, whole_characters),
        "doc_id long, n_bytes long, kept binary, span_starts array<long>, span_ends array<long>")
