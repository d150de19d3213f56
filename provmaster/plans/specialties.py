"""Specialties that providers often hold together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provmaster.plans.master import bridge_npi_taxonomy
from provmaster.schemas import LIST_SEPARATOR
from provmaster.session import checkpointed


def common_sets(bridge: DataFrame, share: float = 0.001) -> DataFrame:
    """How the specialties of each common set imply one another.

    A set of two or more codes is common if at least two providers, and at least `share` of all
    that have any code, hold all of it. Returns a row per common set and code in it: given (the
    other codes in order), implied (that code), providers, confidence (the share of holders of
    `given` who hold `implied`) and lift (that over the share of all providers who do).

    Sets are found with frequent-pattern trees, which Spark splits by their last code, so no
    provider's combinations are spelled out.
    """
    held = checkpointed(bridge.where("taxonomy_code <> ''").groupBy("npi")
                        .agg(F.collect_set("taxonomy_code").alias("codes")))
    total = held.count()
    least = max(2, -int(-Fraction(str(share)) * total // 1))
    # Half a provider less than the limit, so that rounding can't raise it.
    model = FPGrowth(itemsCol="codes", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    sets = checkpointed(model.fit(held).freqItemsets.select(
        F.array_sort("items").alias("codes"), F.col("freq").alias("providers")))
    rules = (sets.where(F.size("codes") > 1).select("codes", "providers", F.explode("codes").alias("implied"))
             .select("providers", "implied", F.array_remove("codes", F.col("implied")).alias("given")))
    holders = sets.select(F.col("codes").alias("given"), F.col("providers").alias("given_holders"))
    single = sets.where(F.size("codes") == 1).select(
        F.col("codes")[0].alias("implied"), F.col("providers").alias("implied_holders"))
    confidence = F.col("providers") / F.col("given_holders")
    return (rules.join(holders, "given").join(single, "implied")
            .select(F.array_join("given", LIST_SEPARATOR).alias("given"), "implied", "providers",
                    confidence.alias("confidence"),
                    (confidence / (F.col("implied_holders") / F.lit(total))).alias("lift")))


def specialty_rules(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Specialties that providers often hold together, and how strongly some imply another."""
    return common_sets(bridge_npi_taxonomy(spark, folder), share)
