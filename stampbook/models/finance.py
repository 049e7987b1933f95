"""Enriched transactions and the monthly counts used for revenue sharing with the tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import truncate_to_month
from stampbook.models import staging
from stampbook.models.cards import JOIN_AUTH_TYPES
from stampbook.models.members import MEMBERS, with_plan
from stampbook.operators.joins import lookup_join
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables


def enrich_transactions(
    transactions: DataFrame,
    members: DataFrame,
    cards: DataFrame,
    *,
    also: tuple[str, ...] = ()
) -> DataFrame:
    """Return known users' transactions per brand, with the plan's company. ``also`` lists extra columns to select."""
    known_user_transactions = lookup_join(transactions, members, "user_id", "inner")
    return with_plan(known_user_transactions, cards, "loyalty_plan_company").select(
        *also,
        F.to_date("event_date_time").alias("date"),
        "loyalty_card_id",
        "user_id",
        "loyalty_plan_name",
        "spend_amount",
        "loyalty_plan_company",
        F.explode_outer("brands").alias("brand"),
    )


def filter_signups_by_channel(user_events: DataFrame, channel: str) -> DataFrame:
    """Filter to a channel's account creations, which permanently attribute a user to that tenant."""
    return user_events.filter(
        (F.col("event_type") == "CREATED") & (F.col("channel") == channel)
    )


def count_active_members(
    transactions: DataFrame, user_events: DataFrame, *, tenant_channel: str
) -> DataFrame:
    """Count distinct loyalty IDs in transactions by the tenant's users, per month and merchant."""
    tenant_users = staging.distinct_users(
        filter_signups_by_channel(user_events, tenant_channel)
    )
    return (
        staging.of_users(transactions, tenant_users)
        .groupBy(
            truncate_to_month("event_date_time").alias("date"),
            F.col("provider_slug").alias("merchant"),
        )
        .agg(
            F.lit(tenant_channel).alias("channel"),
            F.count_distinct("loyalty_id").alias("active_user"),
        )
    )


def count_joined_cards(card_adds: DataFrame, *, tenant_channel: str) -> DataFrame:
    """Count distinct cards from new plan enrollments through the tenant, per month and plan."""
    is_successful_join = (F.col("event_type") == "SUCCESS") & F.col("auth_type").isin(
        *JOIN_AUTH_TYPES
    )
    month = truncate_to_month("event_date_time").cast("timestamp_ntz")
    return (
        card_adds.filter(is_successful_join & (F.col("channel") == tenant_channel))
        .groupBy(month.alias("report_month"), "channel", "loyalty_plan_name")
        .agg(F.count_distinct("loyalty_card_id").alias("joined_cards"))
    )


TRANSACTIONS_ENRICHED = Mart(
    "transactions_enriched",
    enrich_transactions,
    (tables.TRANSACTIONS, MEMBERS, staging.CARDS),
    schema="dashboards_anon",
    table="transactions",
    control="spend_amount",
    summary=False,
)
REVENUE_SHARE_ACTIVE = Mart(
    "revenue_share_active",
    count_active_members,
    (tables.TRANSACTIONS, staging.CREATIONS_AND_DELETIONS),
    ("tenant_channel",),
    schema="finance",
    table="revenue_share_active",
)
REVENUE_SHARE_USERS = Mart(
    "revenue_share_users",
    count_joined_cards,
    (staging.KNOWN_SUCCESSFUL_ADDS,),
    ("tenant_channel",),
    schema="finance",
    table="revenue_share_users",
)


def transactions_enriched(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish known users' transactions with their plan's company and the user's brand."""
    return publish(TRANSACTIONS_ENRICHED, spark, source_dir, settings, warehouse)


def revenue_share_active(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish each merchant's monthly active members among the tenant's users."""
    return publish(REVENUE_SHARE_ACTIVE, spark, source_dir, settings, warehouse)


def revenue_share_users(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the number of cards newly enrolled through the tenant per month and plan."""
    return publish(REVENUE_SHARE_USERS, spark, source_dir, settings, warehouse)
