"""Unified event timeline for known users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import MICROSECOND
from stampbook.models import staging
from stampbook.models.members import MEMBERS, PLAN_COLUMNS, with_plan
from stampbook.operators.joins import lookup_join
from stampbook.operators.lifecycle import PURCHASE, VISIT
from stampbook.operators.ordered import order_by_time, with_lag_lead
from stampbook.operators.ranges import range_join
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.plans.model import FrameRegistry, View
from stampbook.sources import tables

ACCOUNT_OPENED = "CREATE"
ACCOUNT_CLOSED = "DELETE"
CARD_REGISTERED = "LC_REGISTER"
CARD_REMOVED = "LC_REMOVE"


def get_effective_account_changes(
    user_events: DataFrame, split: SkewSplit
) -> DataFrame:
    """Return the effective account creations and deletions for the users in a skew split.

    A creation is effective if it is the user's last account event or is immediately followed by a deletion,
    which is then effective too. Any other event directly after it, even a visit, invalidates the creation.
    """
    events = split.gather(
        user_events.select("user_id", "event_date_time", "event_id", "event_type")
    ).distinct()
    sequenced_events = with_lag_lead(
        events,
        order_by_time(["user_id"], "event_date_time", "event_id", hot=split.is_hot),
        following=["event_type", "event_date_time"],
    )
    is_effective = F.coalesce(F.col("next_event_type") == "DELETED", F.lit(True))
    interval_endpoints = F.stack(
        F.lit(2),
        F.lit(ACCOUNT_OPENED),
        "event_date_time",
        F.lit(ACCOUNT_CLOSED),
        "next_event_date_time",
    )
    return (
        sequenced_events.filter((F.col("event_type") == "CREATED") & is_effective)
        .select("user_id", interval_endpoints.alias("event", "event_date_time"))
        .filter(F.col("event_date_time").isNotNull())
    )


def get_app_visits(user_events: DataFrame) -> DataFrame:
    """Return wallet refresh events, each of which represents an app visit."""
    visits = user_events.filter(F.col("event_type") == VISIT)
    return visits.select("user_id", "event_date_time", F.lit(VISIT).alias("event"))


def list_card_changes(card_adds: DataFrame, card_removals: DataFrame) -> DataFrame:
    """Union successful card adds and card removals as events, including those of unknown users."""
    columns = [
        "event_id",
        "event_date_time",
        "user_id",
        "external_user_ref",
        "channel",
        "brand",
        "loyalty_card_id",
    ]
    registrations = card_adds.filter(F.col("event_type") == "SUCCESS")
    return registrations.select(
        *columns, F.lit(CARD_REGISTERED).alias("event")
    ).unionByName(card_removals.select(*columns, F.lit(CARD_REMOVED).alias("event")))


def list_purchases(transactions: DataFrame) -> DataFrame:
    """Convert each transaction row to a purchase event."""
    return transactions.select(
        "user_id", "event_date_time", "loyalty_card_id", F.lit(PURCHASE).alias("event")
    )


def unify_events(
    user_events: DataFrame,
    card_changes: DataFrame,
    purchases: DataFrame,
    members: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """Build the timeline, with one row per event and user brand.

    A visit counts as engagement with every plan in the wallet, so for users with a brand it is replicated
    once per earlier card registration, even if the card has since been removed.
    """
    # Null out the IDs of users without a brand so they never match. Joining on the original user_id would make Spark
    # recompute members with the null user filtered out.
    branded_users = members.select(
        F.when(F.size("brands") > 0, F.col("user_id")).alias("user_id")
    ).dropna()
    registrations = with_plan(
        card_changes.filter(F.col("event") == CARD_REGISTERED), cards
    ).select(
        "user_id",
        (F.col("event_date_time") + F.lit(MICROSECOND)).alias("held_from"),
        *PLAN_COLUMNS
    )
    event_dfs = [with_plan(union_all([card_changes, purchases]), cards)]
    for split in detect_skew_splits("user_id", user_events, card_changes, paired=True):
        visits = split.keep(get_app_visits(user_events))
        branded_registrations = split.join(
            split.keep(registrations), branded_users, "semi"
        )
        event_dfs.append(
            range_join(
                visits,
                branded_registrations,
                split,
                "event_date_time",
                "held_from",
                end=None,
                how="left",
            )
        )
        event_dfs.append(get_effective_account_changes(user_events, split))
    return lookup_join(union_all(event_dfs), members, "user_id", "inner").select(
        "user_id",
        "event_date_time",
        "event",
        F.col("loyalty_plan_name").alias("loyalty_plan"),
        "loyalty_plan_company",
        F.explode_outer("brands").alias("brand"),
    )


CARD_CHANGES = View(
    "card_changes", list_card_changes, (staging.SUCCESSFUL_ADDS, tables.CARD_REMOVALS)
)
PURCHASES = View("purchases", list_purchases, (tables.TRANSACTIONS,))
USER_EVENT_TIMELINE = View(
    "user_event_timeline",
    unify_events,
    (staging.USER_EVENTS, CARD_CHANGES, PURCHASES, MEMBERS, staging.CARDS),
)


def user_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return known users' account changes, visits, purchases and card changes as one timeline, exploded by brand."""
    return FrameRegistry(spark, source_dir)[USER_EVENT_TIMELINE]
