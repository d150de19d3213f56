"""Learning jobs: specialty from name words, and a learned facility-link decision."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provmaster.functions import similarity as sim
from provmaster.functions.text import name_tokens, normalize_name, token_sorted_name
from provmaster.operators import linkage
from provmaster.plans.master import dim_ccn, dim_npi
from provmaster.schemas import DEFAULT_LINK_THRESHOLD
from provmaster.session import checkpointed
from provmaster.sources.tables import read_table


def _split(npi: F.Column, test_percent: int) -> F.Column:
    """A fixed split by a hash of the id, so reruns and recomputed tasks agree."""
    return F.when(F.pmod(F.xxhash64(npi), F.lit(100)) < test_percent, F.lit("test")) \
        .otherwise(F.lit("train"))


def predicted_specialties(train: DataFrame, rows: DataFrame, buckets: int = 1 << 15,
                          smoothing: float = 1.0) -> DataFrame:
    """`rows` with predicted_taxonomy and confidence, by naive Bayes over their `words`.

    `train` holds words and primary_taxonomy. Each word, however rare, is hashed to one of
    `buckets` features, so no vocabulary is gathered; the model has one weight per
    (specialty, feature). Training is a single distributed aggregation; the fitted model is
    small enough to ship to every task. Without training rows both columns are NULL.
    """
    if train.isEmpty():
        return rows.withColumns({"predicted_taxonomy": F.lit(None).cast("string"),
                                 "confidence": F.lit(None).cast("double")})
    indexer = StringIndexer(inputCol="primary_taxonomy", outputCol="label",
                            handleInvalid="skip").fit(train)
    vectorizer = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets)
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(
        indexer.transform(vectorizer.transform(train)))
    back = IndexToString(inputCol="prediction", outputCol="predicted_taxonomy",
                         labels=indexer.labels)
    return back.transform(model.transform(vectorizer.transform(rows))).select(
        *rows.columns, "predicted_taxonomy",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def specialty_from_names(dims: DataFrame, test_percent: int = 20) -> DataFrame:
    """Specialties predicted from name words, trained on organizations that have one.

    Words are the normalized name tokens (noise words dropped). Returns one row per
    organization: npi, org_name, primary_taxonomy (known, may be NULL), predicted_taxonomy,
    confidence (posterior of the prediction), split ('train', 'test' or 'unlabeled').
    """
    orgs = dims.where(F.col("entity_type") == "2").select(
        "npi", "org_name", "primary_taxonomy", name_tokens("org_name").alias("words"))
    orgs = checkpointed(orgs.withColumn(
        "split", F.when(F.col("primary_taxonomy").isNull(), F.lit("unlabeled"))
        .otherwise(_split(F.col("npi"), test_percent))))
    return predicted_specialties(orgs.where(F.col("split") == "train"), orgs).select(
        "npi", "org_name", "primary_taxonomy", "predicted_taxonomy", "confidence", "split")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy on the test split next to always predicting the commonest training code."""
    top = (predictions.where(F.col("split") == "train").groupBy("primary_taxonomy")
           .agg(F.count(F.lit(1)).alias("n"))
           .agg(F.max(F.struct("n", F.col("primary_taxonomy"))).alias("top")).first())
    code = top["top"]["primary_taxonomy"] if top and top["top"] else None
    test = predictions.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted_taxonomy") == F.col("primary_taxonomy")).cast("double"))
        .alias("accuracy"),
        F.avg((F.lit(code) == F.col("primary_taxonomy")).cast("double")).alias("baseline"))


def org_taxonomy_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization's specialty predicted from its name words."""
    return specialty_from_names(dim_npi(spark, folder))


def trade_name_examples(trade_names: DataFrame, dims: DataFrame) -> DataFrame:
    """Organizations with a specialty and a trade name: npi, primary_taxonomy, words.

    `words` are the distinct words of all the npi's trade names that hold a letter or digit.
    Names are reduced to distinct words before any npi's are gathered.
    """
    named = trade_names.where(F.col("trade_name").rlike(r"[\p{L}\p{N}]"))
    words = (named.select("npi", F.explode_outer(name_tokens("trade_name")).alias("word"))
             .distinct().groupBy("npi").agg(F.collect_list("word").alias("words")))
    known = dims.where((F.col("entity_type") == "2") & (F.col("primary_taxonomy") != ""))
    return known.select("npi", "primary_taxonomy").join(words, "npi")


def specialty_accuracy(examples: DataFrame) -> DataFrame:
    """How often specialties are predicted right on npis ending in 0 or 5, which aren't learned from.

    One row per specialty among them and one, 'ALL', for all: taxonomy_code, held_out,
    correct, accuracy and baseline_accuracy, that of always guessing the most common
    specialty of the other npis (of equally common ones, the smallest).
    """
    examples = checkpointed(examples.withColumn("_held_out", F.col("npi").rlike("[05]$")))
    train = examples.where(~F.col("_held_out"))
    common = (train.groupBy("primary_taxonomy").count()
              .orderBy(F.desc("count"), "primary_taxonomy").first())
    code = F.col("primary_taxonomy")
    held_out = checkpointed(predicted_specialties(train, examples.where("_held_out")).select(
        code, F.coalesce(F.col("predicted_taxonomy") == code, F.lit(False)).alias("hit"),
        F.coalesce(code == F.lit(common and common["primary_taxonomy"]), F.lit(False)).alias("common")))
    totals = [F.count(F.lit(1)).alias("held_out"), F.count_if("hit").alias("correct"),
              F.avg(F.col("hit").cast("int")).alias("accuracy"),
              F.avg(F.col("common").cast("int")).alias("baseline_accuracy")]
    return (held_out.groupBy(code.alias("taxonomy_code")).agg(*totals)
            .unionByName(held_out.agg(*totals).withColumn("taxonomy_code", F.lit("ALL"))))


def org_taxonomy_prediction_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of specialties predicted from trade names, next to a fixed guess."""
    return specialty_accuracy(trade_name_examples(read_table(spark, folder, "trade_names"),
                                                  dim_npi(spark, folder)))


LINK_FEATURES = ["match_score", "contained", "shared_words", "same_zip", "same_city"]


def _facility_evidence(facilities: DataFrame) -> DataFrame:
    """What pairs are judged by, computed once per facility."""
    return (facilities.select("ccn", F.col("name").alias("facility_name"), F.col("zip5").alias("_fz"),
                              F.upper(F.trim("city")).alias("_fc"),
                              F.array_distinct(name_tokens("name")).alias("_fw"),
                              normalize_name("name").alias("_fn"), token_sorted_name("name").alias("_fs"))
            .withColumn("_fi", sim.char_indices("_fs")).withColumn("_masks", sim.pattern_masks("_fi"))
            .withColumn("_fl", F.length("_fs")).drop("_fi", "_fs"))


def _organization_evidence(providers: DataFrame) -> DataFrame:
    """What pairs are judged by, computed once per provider."""
    return (providers.select("npi", "org_name", "entity_type", F.col("zip5").alias("_oz"),
                             F.upper(F.trim("city")).alias("_oc"),
                             F.array_distinct(name_tokens("org_name")).alias("_ow"),
                             token_sorted_name("org_name").alias("_os"))
            .withColumn("_oi", sim.char_indices("_os")).withColumn("_ol", F.length("_os")).drop("_os"))


def _features(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` and the features of rows holding both sides' evidence."""
    both = F.size(F.array_intersect("_fw", "_ow"))
    score = sim.ratio(sim.lcs_length("_fl", "_masks", "_oi"), F.col("_fl"), F.col("_ol"))
    fixed = ((F.col("_fz") == F.col("_oz")) & (F.col("_fn") != "")
             & (F.col("match_score") >= DEFAULT_LINK_THRESHOLD)
             & F.coalesce(F.col("entity_type") == "2", F.lit(False)))
    return rows.withColumn("match_score", score).select(
        *columns, "facility_name", "org_name", "match_score",
        (both / F.greatest(F.least(F.size("_fw"), F.size("_ow")), F.lit(1))).alias("contained"),
        (both / F.greatest(F.size(F.array_union("_fw", "_ow")), F.lit(1))).alias("shared_words"),
        (F.col("_fz") == F.col("_oz")).cast("double").alias("same_zip"),
        F.coalesce(F.col("_fc") == F.col("_oc"), F.lit(False)).cast("double").alias("same_city"),
        fixed.alias("cutoff_link"))


def pair_features(pairs: DataFrame, facilities: DataFrame, providers: DataFrame) -> DataFrame:
    """Evidence that a facility and an organization are the same, for pairs of (ccn, npi).

    Takes the facility and provider dimensions; pairs naming an unknown id drop out. Adds both
    names, the token-sort match_score, the share of the shorter name's words found in the
    other (contained), the overlap of both word sets (shared_words), equal postal prefix and
    city, and cutoff_link: whether the fixed rule links the pair.
    """
    return _features(pairs.join(_facility_evidence(facilities), "ccn")
                     .join(_organization_evidence(providers), "npi"), pairs.columns)


def likely_features(facilities: DataFrame, organizations: DataFrame) -> DataFrame:
    """The `pair_features` that occur among a facility's likely pairs, each with the smallest npi.

    Pairs that look alike are judged alike, so one of them stands for all. Has no names.
    """
    city = F.upper(F.trim("city"))
    found = linkage.likely_evidence(facilities, organizations, {
        "same_zip": (F.col("zip5"), F.col("zip5")), "same_city": (city, city)})
    features = found.groupBy("ccn", "match_score", "contained", "shared_words", "same_zip",
                             F.coalesce("same_city", F.lit(False)).alias("same_city")).agg(F.min("npi").alias("npi"))
    return features.select(
        "ccn", "npi", "match_score", "contained", "shared_words", F.col("same_zip").cast("double").alias("same_zip"),
        F.col("same_city").cast("double").alias("same_city"),
        (F.col("same_zip") & (F.col("match_score") >= DEFAULT_LINK_THRESHOLD)).alias("cutoff_link"))


def review_decisions(reviews: DataFrame) -> DataFrame:
    """The latest decision on each reviewed pair: ccn, npi, is_match.

    Undecided reviews don't count; of decisions with one date, a rejection does.
    """
    return (reviews.where(F.col("decision").isin("accepted", "rejected")).groupBy("ccn", "npi")
            .agg(F.max(F.struct("reviewed_on", "decision")).alias("last"))
            .select("ccn", "npi", (F.col("last.decision") == "accepted").alias("is_match")))


def with_link_probability(train: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows` of `pair_features` with link_probability and model_link, learned from `train`.

    A logistic regression over the features; `train` also holds is_match. Without any
    training rows, nothing is linked.
    """
    if train.isEmpty():
        return rows.withColumns({"link_probability": F.lit(0.0), "model_link": F.lit(False)})
    assembler = VectorAssembler(inputCols=LINK_FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(
        assembler.transform(train).withColumn("label", F.col("is_match").cast("double")))
    probability = vector_to_array("probability")[1]
    return model.transform(assembler.transform(rows)).select(
        *rows.columns, probability.alias("link_probability"), (probability >= 0.5).alias("model_link"))


def link_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each facility's likeliest organization, by a model learned from all reviewed links.

    The model judges the organizations at the facility's address and those sharing the most
    telling word of its name, and its decision stands next to the fixed cutoff's. Facilities
    without any such organization give no row.
    """
    facilities, providers = checkpointed(dim_ccn(spark, folder)), checkpointed(dim_npi(spark, folder))
    reviewed = review_decisions(read_table(spark, folder, "link_reviews"))
    organizations = providers.where("entity_type = '2'")
    judged = with_link_probability(checkpointed(pair_features(reviewed, facilities, providers)),
                                   likely_features(facilities, organizations))
    likeliest = Window.partitionBy("ccn").orderBy(F.desc("link_probability"), "npi")
    return (judged.withColumn("_r", F.row_number().over(likeliest)).where("_r = 1")
            .join(facilities.select("ccn", F.col("name").alias("facility_name")), "ccn")
            .join(organizations.select("npi", "org_name"), "npi")
            .select("ccn", "facility_name", "npi", "org_name", "match_score", "link_probability",
                    "model_link", "cutoff_link"))


def link_quality(decided: DataFrame) -> DataFrame:
    """The model and the fixed cutoff compared on facilities whose id ends in a digit.

    Takes pairs with `pair_features` and is_match; the model learns from the other
    facilities' pairs. One row per method: pairs, accepted (by reviewers), linked (by the
    method), hits, errors, precision and recall, NULL where nothing was linked or accepted.
    Without held-out pairs, both methods count 0.
    """
    decided = checkpointed(decided.withColumn("_held_out", F.col("ccn").rlike("[0-9]$")))
    judged = with_link_probability(decided.where("not _held_out"), decided.where("_held_out"))
    methods = F.inline(F.array(
        F.struct(F.lit("cutoff_88").alias("method"), F.col("cutoff_link").alias("link")),
        F.struct(F.lit("model").alias("method"), F.col("model_link").alias("link"))))
    counts = judged.select("is_match", methods).groupBy("method").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("is_match").alias("accepted"),
        F.count_if("link").alias("linked"), F.count_if(F.col("is_match") & F.col("link")).alias("hits"))
    methods = decided.sparkSession.createDataFrame([("cutoff_88",), ("model",)], "method string")
    counts = methods.join(counts, "method", "left").fillna(0)
    return counts.select("*", F.expr("accepted + linked - 2 * hits").alias("errors"),
                         F.expr("hits / nullif(linked, 0)").alias("precision"),
                         F.expr("hits / nullif(accepted, 0)").alias("recall"))


def link_match_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the learned link decision and of the fixed cutoff, on reviews held out."""
    reviewed = review_decisions(read_table(spark, folder, "link_reviews"))
    return link_quality(pair_features(reviewed, dim_ccn(spark, folder), dim_npi(spark, folder)))
