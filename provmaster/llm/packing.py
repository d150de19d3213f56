"""Packing documents into fixed-length token sequences, in order, by dynamic programming.

Documents stand end to end in stored order. Sequences are windows of that stream, cut at
document ends (free), at sentence ends (a small penalty) or, in very long sentences, inside
them (a larger one). The cheapest cuts minimise padding plus penalties:

    cost(j) = min over i with at[j] - at[i] <= L of cost(i) + L - (at[j] - at[i]) + penalty(j)

The best i is the minimum of cost(i) + at[i] over a sliding window, which a monotone queue
gives in constant time for each cut point.

Every input partition packs its own stretch of documents, so nothing is shuffled. A stretch
is solved in segments to bound memory; the last, unfinished window of a segment moves on to
the next, so only a partition's last sequence is cut short.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from provmaster.llm.corpus import with_text
from provmaster.llm.word_table import word_ids

SENTENCE_END = re.compile(r"(?<=[.!?])[ \t\r\n]|\n")
SENTENCE_PENALTY, INSIDE_PENALTY = 16, 256
INSIDE_STEP = 256
SEGMENT_TOKENS = 2_000_000

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


def best_cuts(at: list[int], penalty: list[int], length: int) -> list[int]:
    """Positions that end each window, minimising padding plus the penalties of the cuts.

    `at` holds the increasing cut points after 0, no two further apart than `length`; the
    last one ends the stream.
    """
    at, penalty = [0, *at], [0, *penalty]
    keys, came_from, queue = [0], [0], deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        came_from.append(i)
        key = keys[i] + length + penalty[j]  # cost(j) + at[j]
        keys.append(key)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1]


def _tokenized(text: str, table: dict, end_id: bytes) -> tuple[bytes, list[int]]:
    """A document's ids with the closing id, and where its sentences end, in tokens."""
    parts, ends, n = [], [], 0
    for sentence in SENTENCE_END.split(text):
        ids = b"".join([table[w] for w in
                        sentence.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")])
        if ids:
            parts.append(ids)
            n += len(ids) // 4
            ends.append(n)
    parts.append(end_id)
    return b"".join(parts), ends[:-1]


def _cut_points(docs: list[tuple], length: int) -> tuple[list[int], list[int]]:
    """Cut points of a segment's stream and their penalties."""
    at, penalty, base = [], [], 0
    for _, ids, ends, skip in docs:
        total = len(ids) // 4
        last = skip
        for end in [e for e in ends if e > skip] + [total]:
            if end - last > min(2 * INSIDE_STEP, length):
                inside = range(last + min(INSIDE_STEP, length), end, min(INSIDE_STEP, length))
                at.extend([base + p - skip for p in inside])
                penalty.extend([INSIDE_PENALTY] * len(inside))
            at.append(base + end - skip)
            penalty.append(SENTENCE_PENALTY)
            last = end
        penalty[-1] = 0
        base += total - skip
    return at, penalty


def _pack(docs: list[tuple], length: int, first_sequence: int, final: bool):
    """Pieces of a segment's documents, and the documents (or rests of them) left over."""
    cuts = best_cuts(*_cut_points(docs, length), length)
    if not final:
        cuts.pop()
    pieces, sequence, begin = [], first_sequence, 0
    queue = deque(docs)
    for end in cuts:
        offset = 0
        while offset < end - begin:
            doc_id, ids, ends, skip = queue.popleft()
            total = len(ids) // 4
            n = min(total - skip, end - begin - offset)
            pieces.append((doc_id, skip, n, ids[4 * skip:4 * (skip + n)], total, sequence, offset))
            offset += n
            if skip + n < total:
                queue.appendleft((doc_id, ids, ends, skip + n))
        begin = end
        sequence += 1
    return pieces, list(queue), sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents, in stored order, into sequences of at most `length` tokens.

    A document's tokens are its text's ids, by the tokenizer file, then `end_id`. Returns
    one row per piece of a document: doc_id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in its sequence, gapless from 0). Each token lies in exactly one piece.
    Null and empty texts are the closing id alone. Rows without an id are left out;
    repeated rows are packed each.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0

        def out(final: bool):
            nonlocal waiting, tokens, sequence
            pieces, waiting, sequence = _pack(waiting, length, sequence, final)
            tokens = 0
            for at in range(0, len(pieces), 2048):
                columns = zip(*pieces[at:at + 2048])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist()):
                ids, ends = _tokenized(text, table, closing)
                waiting.append((doc_id, ids, ends, 0))
                tokens += len(ids) // 4
                if tokens >= SEGMENT_TOKENS:
                    yield from out(final=False)
        if waiting:
            yield from out(final=True)

    return with_text(docs, id_col, text_col).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
