"""The corpus operators applied to a folder of tables, as (spark, folder) -> DataFrame jobs.

Each job runs its operator over the whole table and returns compact digests of its output,
so that results of any size can be compared; the operators themselves return the texts,
ids and spans. Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.llm import (
    exact_dedup, exact_search, language_id, line_dedup, neighbours, packing, periodic_runs, pieces,
    quality, repeated_text, sharding, simhash, turn_repair,
)
from provmaster.llm.corpus import id_remainder, tokenizer_file

SEQUENCE_TOKENS = 4096
GOOD_QUALITY = 0.3
BOILERPLATE_SITES = 10
NEIGHBOURS = 20
SIMHASH_WORDS, SIMHASH_DISTANCE = 4, 4


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among texts equal up to white space."""
    return exact_dedup.equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of the documents with nearly equal bytes."""
    shards = sharding.balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to subword pieces and decoded again, as counts and digests."""
    encoded = pieces.encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"),
                                       tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into 4096-token sequences, with a checksum of each piece's ids."""
    packed = packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                    tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose four-word SimHash fingerprints differ in at most four bits, grouped."""
    groups = simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"),
                                     SIMHASH_WORDS, SIMHASH_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, predicted by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = id_remainder("doc_id", 5) == 0
    weights = quality.learn(docs, labels.where(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less the passages of 50 bytes or more that earlier documents hold."""
    kept = repeated_text.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("span_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less the lines that ten or more sources share, as counts and digests."""
    kept = line_dedup.remove_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"),
                                         BOILERPLATE_SITES)
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def best_fixed_point_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding, exactly, in steps of 1/64."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return exact_search.search(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS, steps=64)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Documents' runs of repeated words: their number, the strongest, and digests of the rest."""
    found = periodic_runs.collapse_runs(docs)
    listed = "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.expr(listed), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, cheapest edits and a digest of its repaired turns."""
    report, repaired = turn_repair.repair(turns)
    line = F.struct("segment", "nth", F.concat("role", F.lit(":"), "text").alias("line"))
    whole = repaired.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(line))["line"], "\n").alias("whole"))
    return report.join(whole, "conv_id", "left").select(
        report["*"], F.sha2(F.coalesce("whole", F.lit("")), 256).alias("repaired_sha256"))
