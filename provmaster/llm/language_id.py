"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over byte trigrams
tells the languages whose codewords have it set from the others. A text's language is the
one whose codeword loses least against all the classifiers' margins, so a classifier or two
may err without changing the answer; a small lead over the runner-up marks the text as
ambiguous.

The classifiers weigh each trigram by its log-odds between the two sides of the bit. They
need only one count per language and hashed trigram, summed over all labelled texts by a
grouped aggregate, so learning uses every labelled row and gathers a table of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provmaster.llm.corpus import byte_view, small_batches

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = r"\p{L}"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """One row of +1 / -1 bits per language, no column constant.

    Up to six languages get every way of splitting them in two; more get random balanced
    splits, fifteen or ten times the bits needed to number the languages.
    """
    if languages <= 6:
        splits = range(1, 1 << max(0, languages - 1))
        bits = [[split >> i & 1 for split in splits] for i in range(languages)]
        return 2 * np.array(bits, np.int64).reshape(languages, len(splits)) - 1
    length = max(15, 10 * int(np.ceil(np.log2(languages))))
    half = np.where(np.arange(languages) % 2, 1, -1)
    rng = np.random.default_rng(seed)
    return np.stack([rng.permutation(half) for _ in range(length)], axis=1)


def _padded(text: Column) -> Column:
    """Lower-case text between spaces, so that words' ends are part of its trigrams."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(" "))


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at every byte of a batch of texts, and where each text starts.

    The last two bytes of a text start no trigram and get the bucket after the last.
    """
    data, at = byte_view(column)
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[:-2] = data
    hashed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    buckets = (hashed >> np.uint32(16)).astype(np.int32)
    ends = at[1:]
    buckets[ends - 1] = BUCKETS
    buckets[ends - 2] = BUCKETS
    return buckets, at[:-1]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # languages x bits, +1 / -1
    weights: np.ndarray  # bits x (buckets + 1), log-odds of the bit being +1

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index for each padded text, and its probability-like score."""
        buckets, starts = _trigrams(column)
        lengths = np.diff(np.append(starts, len(buckets)))
        margins = np.zeros((len(starts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[:, bit] = np.add.reduceat(weights[buckets], starts, dtype=np.float64)
        # Neighbouring trigrams overlap: a text's evidence grows slower than its length.
        margins /= np.sqrt(lengths)[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(axis=2)
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), (scores / scores.sum(axis=1, keepdims=True)).max(axis=1)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language; other columns are not looked at."""
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column("text").filter(pa.array(codes == i))
                found = np.bincount(_trigrams(own)[0], minlength=BUCKETS + 1)[:BUCKETS]
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                 pa.array(found[seen], pa.int64())], schema=schema)

    counts = (labelled.where(F.col(f"`{text_col}`").isNotNull() & F.col(f"`{lang_col}`").isNotNull())
              .select(_padded(F.col(f"`{text_col}`")).alias("text"),
                      F.col(f"`{lang_col}`").cast("string").alias("lang"))
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    # Every language weighs the same, however many texts it has.
    shares = (table + smoothing) / (table + smoothing).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    odds = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T]
    weights = np.zeros((codes.shape[1], BUCKETS + 1), np.float32)
    if odds:
        weights[:, :BUCKETS] = odds
    return LanguageModel(languages, codes, weights)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text", sure: float = 0.6) -> DataFrame:
    """Predict each whole text's language.

    Returns one row per row of `docs`: doc_id, lang_pred, score (0 to 1) and ambiguous
    (score below `sure`). A null text, one without any letter, or any text if the model
    knows no language, is `und` with score 0. Null ids and repeated rows are kept.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()),
                        ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in small_batches(batches):
            known = batch.column("letters").to_numpy(zero_copy_only=False)
            best, score = np.full(len(known), -1), np.zeros(len(known))
            if model.languages:
                best, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0), pa.float64())], schema=schema)

    text = F.col(f"`{text_col}`").cast("string")
    return (docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        _padded(text).alias("text"),
                        F.coalesce(text.rlike(LETTER), F.lit(False)).alias("letters"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double")
            .withColumn("ambiguous", F.col("score") < sure))
