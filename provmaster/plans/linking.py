"""Jobs for reviewing and tuning facility-to-organization linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provmaster.functions.text import normalize_name, token_sorted_name
from provmaster.operators import linkage, rollups
from provmaster.operators.assignment import one_to_one
from provmaster.plans import build as b
from provmaster.plans.master import _dims, bridge_ccn_npi
from provmaster.schemas import DEFAULT_LINK_THRESHOLD
from provmaster.session import checkpointed
from provmaster.sources import tables as src

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def blocked_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every facility and organization pair sharing a postal prefix."""
    d_ccn, d_npi = _dims(spark, folder)
    return linkage.blocked_candidates(d_ccn, d_npi)


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The token-sort score of every candidate pair."""
    d_ccn, d_npi = _dims(spark, folder)
    return linkage.pair_scores(d_ccn, d_npi)


def best_match_top1(spark: SparkSession, folder: str,
                    threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """Each facility's best organization when it scores at least `threshold`."""
    d_ccn, d_npi = _dims(spark, folder)
    pairs = linkage.scored_pairs(d_ccn, d_npi, threshold, best=1)
    return linkage.best_match(pairs, threshold).select("ccn", "npi", "match_score")


def link_candidates_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's three best-scoring organizations, for manual review."""
    d_ccn, d_npi = _dims(spark, folder)
    top = linkage.ranked(linkage.scored_pairs(d_ccn, d_npi, best=3), 3)
    return top.select("ccn", F.col("rank").cast("int"), "npi", "org_name", "match_score")


def low_score_link_triage(spark: SparkSession, folder: str, low: float = 88.0,
                          high: float = 95.0) -> DataFrame:
    """Links scoring from `low` up to below `high`, with both names."""
    d_ccn, d_npi = _dims(spark, folder)
    best = linkage.best_match(linkage.scored_pairs(d_ccn, d_npi, low, best=1), low)
    return (best.where(F.col("match_score") < F.lit(high))
            .select("ccn", "facility_name", "npi", "org_name", "match_score"))


def facility_multi_link_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations that won two or more facilities."""
    d_ccn, d_npi = _dims(spark, folder)
    best = linkage.best_match(linkage.scored_pairs(d_ccn, d_npi, DEFAULT_LINK_THRESHOLD, best=1))
    return (best.groupBy("npi").agg(F.min("org_name").alias("org_name"),
                                    F.count(F.lit(1)).alias("link_count"))
            .where(F.col("link_count") >= 2).select("npi", "org_name", "link_count"))


def _best_per_facility(d_ccn: DataFrame, d_npi: DataFrame,
                       bound: float | None = None) -> DataFrame:
    pairs = linkage.scored_pairs(d_ccn, d_npi, bound)
    return pairs.groupBy("ccn").agg(F.count(F.lit(1)).alias("candidate_count"),
                                    F.max("match_score").alias("best_score"))


def unlinked_facilities(spark: SparkSession, folder: str,
                        threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """Facilities left without a link, with their candidate count and best score."""
    d_ccn, d_npi = _dims(spark, folder)
    stats = _best_per_facility(d_ccn, d_npi)
    rows = d_ccn.join(stats, "ccn", "left")
    return (rows.where(F.col("best_score").isNull() | (F.col("best_score") < F.lit(threshold)))
            .select("ccn", "name", "zip5",
                    F.coalesce(F.col("candidate_count"), F.lit(0).cast("long"))
                    .alias("candidate_count"), "best_score"))


def link_threshold_sweep(spark: SparkSession, folder: str, low: int = 80,
                         high: int = 100) -> DataFrame:
    """Linked facilities at every integer threshold from `low` to `high`.

    Each facility's best score is bucketed by its integer part; the count at t is the
    number of facilities in buckets t and above, a running sum over at most
    high - low + 1 rows.
    """
    d_ccn, d_npi = _dims(spark, folder)
    best = _best_per_facility(d_ccn, d_npi, float(low))
    hist = (best.where(F.col("best_score") >= F.lit(float(low)))
            .groupBy(F.least(F.floor("best_score"), F.lit(high)).cast("int").alias("threshold"))
            .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold"))
    w = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    swept = (grid.join(hist, "threshold", "left")
             .withColumn("linked_facilities",
                         F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("long")))
    return swept.select("threshold", "linked_facilities").orderBy("threshold")


def zip_block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per postal prefix: organizations, facilities and candidate pairs of the block."""
    d_ccn, d_npi = _dims(spark, folder)
    orgs = (d_npi.where(F.col("entity_type") == "2").groupBy("zip5")
            .agg(F.count(F.lit(1)).alias("org_count")))
    fac = d_ccn.groupBy("zip5").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.count_if(normalize_name("name") != "").alias("named"))
    both = orgs.join(fac, "zip5", "full")
    org_count = F.coalesce(F.col("org_count"), F.lit(0).cast("long"))
    return both.select(
        "zip5", org_count.alias("org_count"),
        F.coalesce(F.col("facility_count"), F.lit(0).cast("long")).alias("facility_count"),
        (org_count * F.coalesce(F.col("named"), F.lit(0).cast("long"))).alias("candidate_pairs"))


def match_score_quantiles(spark: SparkSession, folder: str,
                          quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Quantiles of all candidate-pair scores, each an observed score.

    The score returned for q is the smallest one that at least a share q of all scores
    doesn't exceed, or, if ties carry that share over q + 0.01, the largest smaller score
    with a share of at least q - 0.01, if there is one. Pairs are counted per score first;
    only those counts are put in order.
    """
    d_ccn, d_npi = _dims(spark, folder)
    counts = linkage.score_counts(d_ccn, d_npi)
    up_to = Window.orderBy("match_score").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.select("match_score", (F.sum("n").over(up_to)
                                           / F.sum("n").over(Window.partitionBy())).alias("share"))
    slack = F.lit(0.01 + 1e-12)
    wanted = shares.select("match_score", "share", F.explode(
        F.array(*[F.lit(float(q)) for q in quantiles])).alias("quantile"))
    at_least = F.min(F.when(F.col("share") >= F.col("quantile"), F.struct("match_score", "share")))
    below = F.max(F.when((F.col("share") < F.col("quantile"))
                         & (F.col("share") >= F.col("quantile") - slack), F.col("match_score")))
    return (wanted.groupBy("quantile").agg(at_least.alias("up"), below.alias("down"))
            .select("quantile", F.when(F.col("up.share") > F.col("quantile") + slack,
                                       F.coalesce("down", "up.match_score"))
                    .otherwise(F.col("up.match_score")).alias("score")))


def link_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization, aligned lists of its linked facilities, names and scores."""
    return rollups.link_rollup(bridge_ccn_npi(spark, folder))


def address_links(dim_ccn: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """Facilities and organizations at the same street line and city in one postal prefix.

    An equi-join on (zip5, street, city): the key is fine-grained, so even a dense postal
    area splits into many small groups. Independent of names, it confirms or questions
    name-based links. Rows with a NULL or blank street or city never match.
    """
    fac = dim_ccn.select("ccn", F.col("name").alias("facility_name"), "zip5",
                         linkage.normalized_address("addr").alias("_a"),
                         linkage.normalized_address("city").alias("_c"))
    org = dim_npi.where(F.col("entity_type") == "2").select(
        "npi", "org_name", F.col("zip5").alias("_z"),
        linkage.normalized_address("addr1").alias("_oa"), linkage.normalized_address("city").alias("_oc"))
    joined = fac.join(org, (fac["zip5"] == org["_z"]) & (fac["_a"] == org["_oa"])
                      & (fac["_c"] == org["_oc"]))
    return joined.select("ccn", "facility_name", "npi", "org_name", "zip5")


def facility_address_links(spark: SparkSession, folder: str) -> DataFrame:
    """Facility and organization pairs sharing postal prefix, street line and city."""
    d_ccn, d_npi = _dims(spark, folder)
    return address_links(d_ccn, d_npi)


def assigned_facilities(dim_ccn: DataFrame, dim_npi: DataFrame,
                        threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """One organization per facility and one facility per organization: ccn, npi, match_score.

    The links, each scoring at least `threshold` (above 0), have the greatest possible sum of
    scores. Facilities or organizations of one postal prefix whose names have the same words are
    alike, so only one of each is scored and their number never multiplies the pairs.
    """
    fac = checkpointed(dim_ccn.select("ccn", "name", "zip5", token_sorted_name("name").alias("words"))
                       .where("words <> ''"))
    org = checkpointed(dim_npi.where("entity_type = '2'").select(
        "npi", "org_name", "zip5", "entity_type", token_sorted_name("org_name").alias("words")).where("words <> ''"))
    one_fac = fac.groupBy("zip5", "words").agg(F.min("ccn").alias("ccn"), F.min("name").alias("name"))
    one_org = org.groupBy("zip5", "words").agg(F.min("npi").alias("npi"), F.min("org_name").alias("org_name"),
                                               F.min("entity_type").alias("entity_type"))
    pairs = (linkage.scored_pairs(one_fac, one_org, threshold).where(F.col("match_score") >= F.lit(float(threshold)))
             .select(F.col("ccn").alias("a"), F.col("npi").alias("b"), F.col("match_score").alias("gain")))
    members = lambda rows, ones, key, side: rows.select("zip5", "words", F.col(key).alias(f"{side}_id")).join(
        ones.select("zip5", "words", F.col(key).alias(side)), ["zip5", "words"]).select(side, f"{side}_id")
    links = one_to_one(pairs, members(fac, one_fac, "ccn", "a"), members(org, one_org, "npi", "b"))
    return links.select(F.col("a_id").alias("ccn"), F.col("b_id").alias("npi"), F.col("gain").alias("match_score"))


def facility_assignment(spark: SparkSession, folder: str,
                        threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """A one-to-one crosswalk of facilities and current organizations, best in total score."""
    snapshot = b.dim_npi(b.current_registry(src.registry(spark, folder)), assume_unique=True)
    return assigned_facilities(b.dim_ccn(src.facilities(spark, folder)), snapshot, threshold)
