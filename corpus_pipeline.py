"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; `run` writes each
stage's result as Parquet in the shared folder, hands it on and then removes it. All stages but
the last keep the columns of the documents, whatever they are. Documents without an id, and all
but one of those sharing an id, get new ids, so that no text is lost over its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.llm import exact_dedup, language_id, packing, repeated_text, simhash
from provmaster.llm.corpus import tokenizer_file, with_own_ids, written
from provmaster.llm.jobs import SEQUENCE_TOKENS, SIMHASH_DISTANCE, SIMHASH_WORDS
from provmaster.session import new_output_dir, remove_output_dir

LANGUAGES = ("de", "en", "es", "fr")  # those the training sequences are meant for


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` less the ids in `rejected`, which is written first so its size is known."""
    return docs.join(written(rejected.select("doc_id").distinct(), "pipeline"), "doc_id",
                     "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str,
                   languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Keep the documents in one of `languages`, as told from their texts.

    The documents' own `lang` values are what languages are learned from. Documents without a
    letter go, and so do those clearly in another language; ambiguous ones stay. If no document
    names one of `languages`, they can't be told and every document stays.
    """
    docs = with_own_ids(docs)
    model = language_id.learn(docs)
    if not set(languages) & set(model.languages):
        return docs
    found = language_id.identify(docs, model)
    other = ~F.col("ambiguous") & ~F.col("lang_pred").isin(*languages)
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | other))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents equal up to white space, keep the one with the smallest id."""
    docs = with_own_ids(docs)
    return _without(docs, exact_dedup.equal_texts(docs).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents joined by near-equal fingerprints, keep the one with the smallest id."""
    docs = with_own_ids(docs)
    groups = simhash.near_duplicates(docs, SIMHASH_WORDS, SIMHASH_DISTANCE)
    return _without(docs, groups.where("doc_id <> component_id"))


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that earlier documents hold out of the texts; no document is dropped.

    A character count in `n_chars` follows the shorter text.
    """
    docs = with_own_ids(docs)
    kept = repeated_text.remove_repeats(docs, whole_characters=True).select(
        "doc_id", F.decode("kept", "UTF-8").alias("_kept"))
    rest = docs.withColumn("text", F.col("text").isNull()).join(kept, "doc_id")
    changed = {"text": F.when(~F.col("text"), F.col("_kept")).alias("text"),
               "n_chars": F.char_length("_kept").cast("long").alias("n_chars")}
    return rest.select([changed.get(c, F.col(f"`{c}`")) for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(with_own_ids(docs), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("repeated_passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    docs, earlier = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        folder = new_output_dir(spark, "pipeline")
        result = stage(spark, docs, sf_dir)
        result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
        if earlier:
            remove_output_dir(spark, earlier)
        earlier = folder
    return docs
