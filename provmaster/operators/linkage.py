"""Linking facilities to organizations that share no key: blocked fuzzy name matching.

Plan shape:

1. Normalize and sort each side's names once per row, and gather those of a postal prefix in
   tiles. A dense area has up to `salt_buckets` tiles, so it cannot land in one task.
2. Join the tiles on the block key (zip5). Facilities are few (tens of thousands nationally),
   so their tiles are broadcast after their row count is checked.
3. Score the pairs of two tiles of names at a time (`namepairs`); for a cutoff, lossless bounds
   by length and letters come first, so hopeless pairs are never scored.
4. Keep the best candidates per facility with a ranked window, which Spark limits
   per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmaster.functions import similarity as sim
from provmaster.functions.text import name_tokens, normalize_name, token_sorted_name
from provmaster.operators.namepairs import compared, evidence, name_tiles
from provmaster.schemas import DEFAULT_LINK_THRESHOLD, EXACT_METHOD, FUZZY_METHOD

# Facility rows broadcast to every task at most.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64


def organization_candidates(dim_npi: DataFrame) -> DataFrame:
    """Organizations eligible for matching: npi, org_name, zip5, token-sorted match_name."""
    return (dim_npi.where(F.col("entity_type") == "2")
            .select("npi", "org_name", "zip5",
                    token_sorted_name("org_name").alias("match_name")))


def _prepared_orgs(dim_npi: DataFrame) -> DataFrame:
    return dim_npi.where(F.col("entity_type") == "2").select(
        "npi", "org_name", F.col("zip5").alias("o_zip5"), normalize_name("org_name").alias("o_norm"))


def _prepared_facilities(dim_ccn: DataFrame) -> DataFrame:
    return dim_ccn.select("ccn", F.col("name").alias("facility_name"), F.col("zip5").alias("f_zip5"),
                          normalize_name("name").alias("f_norm")).where("f_norm <> ''")


def _block_join(fac: DataFrame, orgs: DataFrame, broadcast_rows: int, salt_buckets: int) -> DataFrame:
    cond = [orgs["o_zip5"] == fac["f_zip5"]]
    if fac.count() <= broadcast_rows:
        return orgs.join(F.broadcast(fac), cond, "inner")
    salted_orgs = orgs.withColumn("_salt", F.pmod(F.xxhash64("npi"), F.lit(salt_buckets)))
    copies = fac.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.lit(salt_buckets - 1).cast("long"))))
    cond = cond + [salted_orgs["_salt"] == copies["_salt"]]
    return salted_orgs.join(copies, cond, "inner").drop("_salt")


def blocked_candidates(dim_ccn: DataFrame, dim_npi: DataFrame,
                       broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Every (facility, organization) pair sharing zip5, '' an ordinary block.

    Facilities whose normalized name is '' are skipped. No cap per block.
    """
    fac = _prepared_facilities(dim_ccn)
    pairs = _block_join(fac, _prepared_orgs(dim_npi), broadcast_rows, salt_buckets)
    return pairs.select("ccn", "npi", F.col("f_zip5").alias("zip5"),
                        F.col("f_norm").alias("facility_match_name"),
                        F.col("o_norm").alias("org_match_name"))


def _tile_pairs(dim_ccn: DataFrame, dim_npi: DataFrame, broadcast_rows: int, salt_buckets: int,
                with_names: bool = True) -> DataFrame:
    """Tiles of facilities `a` and organizations `b` that share a postal prefix.

    Their ids are structs, with the names as given if `with_names`.
    """
    fac = dim_ccn.select(F.col("zip5").alias("block"), F.struct(
        "ccn", *[F.col("name").alias("facility_name"), "zip5"] * with_names).alias("id"),
        token_sorted_name("name").alias("words")).where("words <> ''")
    orgs = dim_npi.where(F.col("entity_type") == "2").select(F.col("zip5").alias("block"), F.struct(
        "npi", *["org_name"] * with_names).alias("id"), token_sorted_name("org_name").alias("words"))
    few = fac.count() <= broadcast_rows
    linked = orgs.join(F.broadcast(fac.select("block").distinct()), "block", "left_semi")
    a, b = name_tiles(fac, "a", salt_buckets), name_tiles(linked, "b", salt_buckets)
    return b.join(F.broadcast(a) if few else a, "block")


def scored_pairs(dim_ccn: DataFrame, dim_npi: DataFrame, threshold: float | None = None,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 salt_buckets: int = DEFAULT_SALT_BUCKETS, best: int | None = None) -> DataFrame:
    """Candidate pairs with their token-sort score.

    With a `threshold`, pairs scoring below it are left out; without one, every candidate pair is
    scored. With `best`, a facility's worse pairs may be left out once so many are better.
    Columns: ccn, facility_name, zip5, npi, org_name, match_score.
    """
    pairs = compared(_tile_pairs(dim_ccn, dim_npi, broadcast_rows, salt_buckets), threshold, best)
    return pairs.select("a_id.ccn", "a_id.facility_name", "a_id.zip5", "b_id.npi", "b_id.org_name",
                        "match_score")


def pair_scores(dim_ccn: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """The score of every candidate pair: ccn, npi, match_score."""
    pairs = compared(_tile_pairs(dim_ccn, dim_npi, DEFAULT_BROADCAST_ROWS, DEFAULT_SALT_BUCKETS, False))
    return pairs.select("a_id.ccn", "b_id.npi", "match_score")


def score_counts(dim_ccn: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """How many candidate pairs have each score: match_score, n."""
    tiles = _tile_pairs(dim_ccn, dim_npi, DEFAULT_BROADCAST_ROWS, DEFAULT_SALT_BUCKETS, False)
    return compared(tiles, counts=True).groupBy("match_score").agg(F.sum("n").alias("n"))


def with_name_score(rows: DataFrame, left: str, right: str, score: str) -> DataFrame:
    """`rows` with the token-sort score of two name columns, 0 to 100, as column `score`.

    Filter by the score only after a checkpoint: a filter pushed below these steps would
    repeat each of them wherever the next one uses it.
    """
    names = (rows.withColumn("_a", token_sorted_name(left)).withColumn("_b", token_sorted_name(right))
             .withColumn("_ai", sim.char_indices("_a")).withColumn("_bi", sim.char_indices("_b"))
             .withColumn("_masks", sim.pattern_masks("_ai"))
             .withColumn("_la", F.length("_a")).withColumn("_lb", F.length("_b")))
    value = sim.ratio(sim.lcs_length("_la", "_masks", "_bi"), F.col("_la"), F.col("_lb"))
    return names.withColumn(score, value).select(*rows.columns, score)


def normalized_address(col: str) -> F.Column:
    """Upper-cased street or city text with runs of spaces collapsed; NULL if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(F.col(col)), " +", " ")), F.lit(""))


def telling_words(dim_ccn: DataFrame, org_words: DataFrame, rarest: int = 1) -> DataFrame:
    """The `rarest` words of each facility's name, by how many `org_words` (npi, word) use them.

    A word that none uses counts too, so a misspelt name isn't compared by CENTER instead.
    """
    use = org_words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    by_use = Window.partitionBy("ccn").orderBy("n", "word")
    return (dim_ccn.select("ccn", F.explode(F.array_distinct(name_tokens("name"))).alias("word"))
            .join(use, "word", "left").withColumn("_r", F.row_number().over(by_use))
            .where(F.col("_r") <= rarest).select("ccn", "word"))


def likely_pairs(dim_ccn: DataFrame, organizations: DataFrame, rarest: int = 1) -> DataFrame:
    """Pairs (ccn, npi) worth comparing, wherever the two are registered.

    They stand at one street line, or the organization's name holds one of the `rarest` words
    of the facility's. A word's users grow with the registry, so there may be far more pairs than
    facilities; `likely_evidence` compares the same pairs without listing them.
    """
    org_words = organizations.select("npi", F.explode(F.array_distinct(name_tokens("org_name"))).alias("word"))
    telling = telling_words(dim_ccn, org_words, rarest)
    streets = [side.select(key, normalized_address(street).alias("street")).where("street is not null")
               for side, key, street in ((dim_ccn, "ccn", "addr"), (organizations, "npi", "addr1"))]
    return (telling.join(org_words, "word").select("ccn", "npi")
            .unionByName(streets[0].join(streets[1], "street").select("ccn", "npi")).distinct())


def likely_evidence(dim_ccn: DataFrame, organizations: DataFrame, same: dict[str, tuple[F.Column, F.Column]]) -> DataFrame:
    """The evidence of all `likely_pairs`, counted per facility (see `namepairs.evidence`).

    `same` names values to compare, each given for facilities and for organizations. Pairs meet
    at the facility's rarest word, or else at their street, and are compared there tile by tile.
    Only distinct evidence leaves a task, so a common word never turns into a row per pair.
    """
    tokens = lambda name: F.array_distinct(name_tokens(name))
    at = lambda kind, value: F.concat(F.lit(f"{kind} "), value)
    org = organizations.select("npi", tokens("org_name").alias("tokens"), token_sorted_name("org_name").alias("words"),
                               normalized_address("addr1").alias("_street"), *[o.alias(c) for c, (_, o) in same.items()])
    telling = telling_words(dim_ccn, org.select("npi", F.explode("tokens").alias("word")))
    fac = dim_ccn.select("ccn", tokens("name").alias("tokens"), token_sorted_name("name").alias("words"),
                         normalized_address("addr").alias("_street"), *[f.alias(c) for c, (f, _) in same.items()])
    places = F.array(F.struct(at("word", F.col("word")).alias("block"), F.lit(None).cast("string").alias("apart")),
                     F.struct(at("street", F.col("_street")).alias("block"), F.col("word").alias("apart")))
    fac = (fac.join(telling, "ccn", "left").select("*", F.inline(places)).where("block is not null")
           .select("block", F.struct("ccn", "apart", "tokens", *same).alias("id"), "words"))
    org = (org.withColumn("block", F.explode(F.concat(F.transform("tokens", lambda w: at("word", w)),
                                                      F.array(at("street", F.col("_street"))))))
           .join(fac.select("block").distinct(), "block", "left_semi")
           .select("block", F.struct("npi", "tokens", *same).alias("id"), "words"))
    met = fac.join(org.select("block").distinct(), "block", "left_semi")
    return evidence(name_tiles(met, "a").join(name_tiles(org, "b"), "block"), list(same))


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The k best candidates per facility: score descending, then smallest npi.

    Adds `rank` (1 to k). The rank filter lets Spark keep at most k rows per facility
    and map partition before the shuffle, so a dense block does not move all its pairs.
    """
    w = Window.partitionBy("ccn").orderBy(F.col("match_score").desc(), F.col("npi").asc())
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def best_match(pairs: DataFrame, threshold: float = DEFAULT_LINK_THRESHOLD) -> DataFrame:
    """Each facility's best-scoring organization, kept when it scores at least `threshold`.

    The cutoff is applied after the ranking, so the score is computed once per pair.
    """
    top = ranked(pairs, 1)
    return top.where(F.col("match_score") >= F.lit(float(threshold))).drop("rank")


def bridge_ccn_npi(dim_ccn: DataFrame, dim_npi: DataFrame,
                   threshold: float = DEFAULT_LINK_THRESHOLD,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Fuzzy facility-to-organization links: one row per linked facility.

    Columns: ccn, facility_name (as given), npi, match_score, match_method.
    """
    pairs = scored_pairs(dim_ccn, dim_npi, threshold, broadcast_rows, salt_buckets, best=1)
    best = best_match(pairs, threshold)
    return best.select("ccn", "facility_name", "npi", "match_score",
                       F.lit(FUZZY_METHOD).alias("match_method"))


def bridge_ccn_npi_exact(dim_ccn: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """Links by equal, non-empty normalized names in the same zip5, scored 100.

    Token order matters here. Among several equal organizations the smallest npi wins.
    The join key is (zip5, name), so a dense postal area spreads over its names.
    """
    fac = _prepared_facilities(dim_ccn)
    orgs = _prepared_orgs(dim_npi).where(F.col("o_norm") != "")
    joined = orgs.join(fac, (orgs["o_zip5"] == fac["f_zip5"]) & (orgs["o_norm"] == fac["f_norm"]))
    best = joined.groupBy("ccn", "facility_name").agg(F.min("npi").alias("npi"))
    return best.select("ccn", "facility_name", "npi", F.lit(100.0).alias("match_score"),
                       F.lit(EXACT_METHOD).alias("match_method"))
