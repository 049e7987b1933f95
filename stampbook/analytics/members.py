"""Member value reports: user profiles, RFM scores and campaign performance."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.analytics.spend import filter_by_currency, get_internal_user_ids
from stampbook.functions.money import total
from stampbook.operators.joins import lookup_join
from stampbook.operators.quantiles import percentile, compute_exact_quantiles
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.settings import DEFAULTS, Settings
from stampbook.sources import tables


def profile_users(
    users: DataFrame,
    user_events: DataFrame,
    card_adds: DataFrame,
    purchases: DataFrame,
    currency: str,
) -> DataFrame:
    """Return one row per account with its lifetime activity. Fact tables are aggregated per user before joining."""
    event_type = F.col("event_type")
    refreshes = user_events.filter(event_type == "REFRESH")
    successful_adds = card_adds.filter(event_type == "SUCCESS")
    refresh_counts = refreshes.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("refreshes")
    )
    card_counts = successful_adds.groupBy("user_id").agg(
        F.count_distinct("loyalty_card_id").alias("cards_added")
    )
    per_merchant = purchases.groupBy("user_id", "provider_slug").agg(
        F.count("*").alias("transactions"),
        F.sum(F.when(F.col("spend_currency") == currency, F.col("spend_amount"))).alias(
            "spend"
        ),
        F.max("event_date_time").alias("last_transaction"),
    )
    merchant_sort_key = F.when(
        F.col("provider_slug").isNotNull(),
        F.struct(-F.col("transactions"), "provider_slug"),
    )
    purchase_stats = per_merchant.groupBy("user_id").agg(
        F.sum("transactions").alias("transactions"),
        total("spend").alias("gbp_spend"),
        F.max("last_transaction").alias("last_transaction"),
        F.min_by("provider_slug", merchant_sort_key).alias("favourite_merchant"),
    )
    is_internal = (
        F.col("is_staff") | F.col("is_superuser") | F.col("is_tester")
    ).eqNullSafe(True)
    return (
        users.select("user_id", "date_joined", is_internal.alias("is_internal"))
        .join(refresh_counts, "user_id", "left")
        .join(card_counts, "user_id", "left")
        .join(purchase_stats, "user_id", "left")
        .fillna(0, ["refreshes", "cards_added", "transactions", "gbp_spend"])
        .withColumnRenamed("gbp_spend", f"{currency.lower()}_spend")
    )


def compute_rfm_scores(purchases: DataFrame, today: date) -> DataFrame:
    """Score each purchaser from 1 to 5 on recency, frequency and spend, by quintile.

    A global ranking would sort all users in a single task. Instead, each score is one plus the number of exact
    quintile boundaries that the user's value exceeds, so only those twelve values are shared across tasks.
    """
    event_date = F.to_date("event_date_time")
    members = (
        purchases.filter(F.col("user_id").isNotNull() & (event_date <= today))
        .groupBy("user_id")
        .agg(
            F.max(event_date).alias("last_date"),
            F.count("*").alias("transactions"),
            total("spend_amount").alias("spend"),
        )
    )
    measures = {
        "recency": F.unix_date("last_date"),
        "frequency": F.col("transactions"),
        "spend": F.col("spend"),
    }
    unpivoted = members.unpivot(
        [], [value.alias(name) for name, value in measures.items()], "measure", "value"
    )
    quintiles = {f"p{percent}": percentile(percent) for percent in (20, 40, 60, 80)}
    boundary_cols = [
        F.max(F.when(F.col("measure") == name, F.array(*quintiles))).alias(name)
        for name in measures
    ]
    boundaries = (
        compute_exact_quantiles(unpivoted, ["measure"], "value", quintiles)
        .select(F.struct(*boundary_cols))
        .scalar()
    )

    def score_measure(name: str) -> Column:
        exceeded = (
            (measures[name] > F.col(f"boundaries.{name}")[i]).cast("int")
            for i in range(len(quintiles))
        )
        return sum(exceeded, F.lit(1)).alias(f"{name}_score")

    return members.withColumn("boundaries", boundaries).select(
        *members.columns, *map(score_measure, measures)
    )


def compare_campaigns(
    users: DataFrame,
    card_adds: DataFrame,
    purchases: DataFrame,
    today: date,
    period: timedelta,
) -> DataFrame:
    """Aggregate customers, card holders, purchasers and spend per campaign over each user's first ``period``.

    Only accounts whose period has elapsed are included, so that old and new campaigns are comparable. Users
    without a campaign are grouped under a null code. Refunds reduce spend, but only users with a positive amount
    count as purchasers.
    """
    joined_at = F.col("date_joined")
    event_time = F.col("event_date_time")
    customers = (
        users.join(get_internal_user_ids(users), "user_id", "anti")
        .filter(F.to_date(joined_at + F.lit(period)) <= today)
        .select("user_id", "marketing_code_id", joined_at)
    )
    successful_adds = card_adds.filter(F.col("event_type") == "SUCCESS").select(
        "user_id", event_time, F.lit(True).alias("is_add")
    )
    initial_activity = (
        lookup_join(
            union_all(
                [
                    successful_adds,
                    purchases.select("user_id", event_time, "spend_amount"),
                ]
            ),
            customers,
            "user_id",
            "inner",
        )
        .filter((event_time >= joined_at) & (event_time < joined_at + F.lit(period)))
        .groupBy("user_id")
        .agg(
            F.max("is_add").alias("has_added"),
            F.bool_or(F.col("spend_amount") > 0).alias("has_bought"),
            F.sum("spend_amount").alias("spend"),
        )
    )
    return (
        customers.join(initial_activity, "user_id", "left")
        .groupBy("marketing_code_id")
        .agg(
            F.count("*").alias("users"),
            F.count("has_added").alias("card_holders"),
            F.count_if("has_bought").alias("purchasers"),
            total("spend").alias("spend"),
            (total("spend").cast("double") / F.count("*")).alias("spend_per_user"),
        )
    )


def campaign_performance(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    period: timedelta = timedelta(days=90),
) -> DataFrame:
    """Compare marketing campaigns by user activity within ``period`` of sign-up (90 days by default)."""
    users, card_adds, transactions = (
        source.read(spark, source_dir)
        for source in (tables.USERS, tables.CARD_ADDS, tables.TRANSACTIONS)
    )
    purchases = filter_by_currency(get_latest_versions(transactions), settings.currency)
    return compare_campaigns(users, card_adds, purchases, settings.today, period)


def user_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per account with its internal-account flag and lifetime activity."""
    users, user_events, card_adds, transactions = (
        source.read(spark, source_dir)
        for source in (
            tables.USERS,
            tables.USER_EVENTS,
            tables.CARD_ADDS,
            tables.TRANSACTIONS,
        )
    )
    return profile_users(
        users,
        user_events,
        card_adds,
        get_latest_versions(transactions),
        settings.currency,
    )


def member_rfm_scores(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each purchaser on recency, frequency and spend relative to all other purchasers."""
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir))
    return compute_rfm_scores(
        filter_by_currency(purchases, settings.currency), settings.today
    )
