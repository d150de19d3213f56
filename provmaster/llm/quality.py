"""Text quality by logistic regression over hashed word n-grams, learned online.

A text is read as words and runs of symbols, single and in pairs; a token that repeats the
one before it is read as "the same again", so degenerate repetition looks alike whatever
the word. Each n-gram is hashed to one of 2^18 weights, so no vocabulary is kept and no rare
word is dropped.

Weights are learned with follow-the-regularised-leader updates, one labelled text at a
time, on a sample of bounded size; a text's score is then a sparse dot product, computed
where the text is read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import with_text
from provmaster.llm.word_table import WordTable

BUCKETS = 1 << 18
TOKEN = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")
SAME_AGAIN = 0x51ED270B
TOKENS_KEPT = 300_000


def _token_table() -> WordTable:
    return WordTable(lambda token: zlib.crc32(token.encode()), TOKENS_KEPT)


def features(text: str, table: dict) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and their values, a vector of length one; bucket 0 is 1."""
    tokens = np.array([table[t] for t in TOKEN.findall(text)], np.uint64)
    if len(tokens) > 1:
        tokens[1:][tokens[1:] == tokens[:-1]] = SAME_AGAIN
    pairs = tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = np.concatenate([tokens * np.uint64(0xD6E8FEB86659FD93), pairs]) >> np.uint64(46)
    buckets, counts = np.unique(grams.astype(np.int64), return_counts=True)
    values = np.log1p(counts)
    norm = np.sqrt((values * values).sum()) or 1.0
    keep = buckets > 0
    return np.append(buckets[keep], 0), np.append(values[keep] / norm, 1.0)


@dataclass
class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader with per-weight step sizes."""

    step: float = 1.0
    smooth: float = 1.0
    l1: float = 0.0
    l2: float = 0.01

    def __post_init__(self):
        self.gradients = np.zeros(BUCKETS)
        self.squares = np.zeros(BUCKETS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        g, rate = self.gradients[at], (self.smooth + np.sqrt(self.squares[at])) / self.step
        return np.where(np.abs(g) <= self.l1, 0.0,
                        (np.sign(g) * self.l1 - g) / (rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-(weights * values).sum())) - label
        gradient = error * values
        grown = self.squares[at] + gradient * gradient
        self.gradients[at] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.step * weights
        self.squares[at] = grown


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = 12_000, passes: int = 3) -> np.ndarray:
    """Weights learned from labelled documents; `labels` holds the ids to learn from.

    At most `most` labelled rows are used, picked by a hash of the id; rows with a null id
    or label are left out. An id labelled more than once counts with its smallest label.
    Without labelled rows all weights are 0 and every score is 0.5.
    """
    schema = pa.schema([("label", pa.int32()), ("at", pa.binary()), ("values", pa.binary())])
    # Ids and labels only, and a fixed number of them: small enough to send everywhere.
    chosen = (labels.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                            F.col(f"`{label_col}`").cast("int").alias("label"))
              .dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table()
        for batch in batches:
            found = [features(t, table) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"),
                 pa.array([at.astype("<i4").tobytes() for at, _ in found], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                schema=schema)

    rows = (with_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label").mapInArrow(read, "label int, at binary, values binary")
            .collect())
    rows.sort(key=lambda r: (zlib.crc32(r["at"]), r["label"]))  # the same order on every run
    model = FollowTheLeader()
    examples = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["values"], "<f4"), r["label"])
                for r in rows]
    for _ in range(passes):
        for at, values, label in examples:
            model.learn(at, values, label)
    return model.weights().astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 (poor) to 1 (good): doc_id, score.

    A null or empty text is scored by the constant term alone. Rows without an id are left
    out; repeated rows are scored each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def dot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table()
        for batch in batches:
            sums = np.array([(weights[at] * values).sum() for at, values in
                             (features(t, table) for t in batch.column("text").to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-sums)), pa.float64())],
                schema=schema)

    return with_text(docs, id_col, text_col).mapInArrow(dot, "doc_id long, score double")
