"""Membership overlap between loyalty plans.

Members are first grouped by their *wallet*, the set of plans that they hold. Plan pairs are then generated per
distinct wallet rather than per member, so their number is bounded by the plan catalogue alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.sources import tables


def build_member_wallets(card_adds: DataFrame) -> DataFrame:
    """Build each user's ``wallet``: a sorted array of the distinct plans they have ever added successfully."""
    memberships = (
        card_adds.filter(F.col("event_type") == "SUCCESS")
        .select("user_id", "loyalty_plan")
        .dropna()
    )
    return memberships.groupBy("user_id").agg(
        F.sort_array(F.collect_set("loyalty_plan")).alias("wallet")
    )


def count_shared_members(wallet_counts: DataFrame) -> DataFrame:
    """Count the ``members`` shared by ``plan_a`` and ``plan_b``, given distinct wallets and their ``count``.

    Each pair appears in both orders, and a plan paired with itself gives its total member count.
    """
    return (
        wallet_counts.withColumn("plan_a", F.explode("wallet"))
        .withColumn("plan_b", F.explode("wallet"))
        .groupBy("plan_a", "plan_b")
        .agg(F.sum("count").alias("members"))
    )


def measure_overlap(card_adds: DataFrame) -> DataFrame:
    """Compute member counts, Jaccard similarity and lift for each pair of plans that share a member."""
    wallet_counts = build_member_wallets(card_adds).groupBy("wallet").count()
    total_members = wallet_counts.select(F.sum("count")).scalar()
    plan_sizes = (
        wallet_counts.select(F.explode("wallet").alias("plan"), "count")
        .groupBy("plan")
        .sum("count")
    )
    members_a = F.col("members_a")
    members_b = F.col("members_b")
    shared_members = F.col("members")
    return (
        count_shared_members(wallet_counts)
        .filter(F.col("plan_a") < F.col("plan_b"))
        .join(plan_sizes.toDF("plan_a", "members_a"), "plan_a")
        .join(plan_sizes.toDF("plan_b", "members_b"), "plan_b")
        .select(
            "plan_a",
            "plan_b",
            members_a,
            members_b,
            shared_members.alias("shared_members"),
            (shared_members / (members_a + members_b - shared_members)).alias(
                "jaccard"
            ),
            (
                shared_members.cast("double")
                * total_members
                / (members_a.cast("double") * members_b)
            ).alias("lift"),
        )
    )


def plan_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which loyalty plans share members, with the lift for each pair."""
    return measure_overlap(tables.CARD_ADDS.read(spark, source_dir))
