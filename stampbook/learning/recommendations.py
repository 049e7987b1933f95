"""Recommend loyalty plans to members based on plan co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.analytics.plans import build_member_wallets, count_shared_members
from stampbook.functions.time import timestamp_ntz_literal
from stampbook.operators.joins import lookup_join
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

# Pseudo-count of members added to every plan to smooth its co-occurrence rates towards overall popularity.
_PRIOR_MEMBERS = 30


def recommend_plans(card_adds: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` plans for each member, excluding plans they already hold.

    A candidate's ``score`` is the share of a held plan's members who also hold it, averaged over the held
    plans and shrunk towards the candidate's overall share for small plans. Members with the same wallet
    get the same recommendations, so these are computed once per distinct wallet.
    """
    members = build_member_wallets(card_adds)
    wallets = materialize(members.groupBy("wallet").count())
    rank = F.row_number().over(
        Window.partitionBy("wallet").orderBy(F.desc("score"), "loyalty_plan")
    )
    top_plans = (
        _score_candidates(wallets, places)
        .withColumn("place", rank)
        .filter(F.col("place") <= places)
    )
    return lookup_join(members, top_plans, "wallet", "inner").select(
        "user_id", "place", "loyalty_plan", "score"
    )


def _score_candidates(wallets: DataFrame, places: int) -> DataFrame:
    """Score plans that co-occur with any plan in the wallet, plus enough popular plans to return ``places`` results.

    Any other plan would be scored on popularity alone, so it cannot outrank these candidates.
    """
    wallet_plans = wallets.select(
        "wallet", "count", F.explode("wallet").alias("plan_a")
    )
    plan_sizes = wallet_plans.groupBy("plan_a").agg(F.sum("count").alias("size"))
    # There is only one row per plan in the catalogue, so an unpartitioned window is safe.
    popularity = plan_sizes.select(
        F.col("plan_a").alias("plan_b"),
        (F.col("size") / wallets.select(F.sum("count")).scalar()).alias(
            "overall_share"
        ),
        F.row_number().over(Window.orderBy(F.desc("size"), "plan_a")).alias("rank"),
    )
    weight = 1 / ((F.col("size") + _PRIOR_MEMBERS) * F.size("wallet"))
    plan_weights = wallet_plans.join(plan_sizes, "plan_a").select(
        "wallet", "plan_a", weight.alias("weight")
    )

    cooccurrence_candidates = plan_weights.join(
        count_shared_members(wallets), "plan_a"
    ).select("wallet", "plan_b", (F.col("weight") * F.col("members")).alias("evidence"))
    popular_candidates = (
        wallets.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.size("wallet") + places))
        )
        .join(popularity, "rank")
        .select("wallet", "plan_b", F.lit(0.0).alias("evidence"))
    )
    priors = plan_weights.groupBy("wallet").agg(
        (F.sum("weight") * _PRIOR_MEMBERS).alias("prior")
    )
    # Round so that the ranking of tied plans does not depend on floating-point summation order.
    score = F.round(F.col("evidence") + F.col("prior") * F.col("overall_share"), 12)
    return (
        cooccurrence_candidates.unionByName(popular_candidates)
        .filter(~F.array_contains("wallet", F.col("plan_b")))
        .groupBy("wallet", "plan_b")
        .agg(F.sum("evidence").alias("evidence"))
        .join(popularity, "plan_b")
        .join(priors, "wallet")
        .select("wallet", F.col("plan_b").alias("loyalty_plan"), score.alias("score"))
    )


@leaves_only_its_result
def plan_recommendations(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    held_out_months: int = 6,
    places: int = 3,
) -> DataFrame:
    """Recommend plans to each member, based on cards added before the cut-off."""
    cutoff = timestamp_ntz_literal(settings.month_start(held_out_months))
    return recommend_plans(
        tables.CARD_ADDS.read(spark, source_dir).filter(
            F.col("event_date_time") < cutoff
        ),
        places,
    )
