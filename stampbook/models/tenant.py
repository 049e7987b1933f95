"""Event log and daily snapshots for the tenant's users.

The tenant identifies a person by ``external_user_ref``, which is stable across ``user_id`` changes. All rows
where it is null are treated as a single person, so null is inherently a hot key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.models.members import PLAN_COLUMNS, with_plan
from stampbook.models.timeline import CARD_CHANGES, CARD_REGISTERED, CARD_REMOVED
from stampbook.operators.daily import (
    compute_daily_totals,
    build_end_of_day_intervals,
    filter_to_report_dates,
    outer_join_counts,
    sum_overlapping_intervals,
)
from stampbook.operators.rows import union_all
from stampbook.plans.build import publish
from stampbook.plans.model import FrameRegistry, Mart, View
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse

PERSON_KEY = "external_user_ref"


def own_card_changes(
    card_changes: DataFrame,
    known_users: DataFrame,
    cards: DataFrame,
    *,
    tenant_channel: str
) -> DataFrame:
    """Return known users' card registrations and removals in the tenant's channel, with the card's plan."""
    return with_plan(
        staging.of_users(
            card_changes.filter(F.col("channel") == tenant_channel), known_users
        ),
        cards,
    )


def filter_tenant_account_changes(
    user_events: DataFrame, tenant_channel: str
) -> DataFrame:
    """Filter to account creations and deletions in the tenant's channel."""
    return user_events.filter(
        (F.col("channel") == tenant_channel)
        & F.col("event_type").isin("CREATED", "DELETED")
    )


def log_events(
    user_events: DataFrame, card_changes: DataFrame, *, tenant_channel: str
) -> DataFrame:
    """Union the tenant's account events, excluding visits, with its card changes."""
    account_events = user_events.filter(
        (F.col("channel") == tenant_channel) & (F.col("event_type") != "REFRESH")
    )
    events = union_all(
        [account_events.withColumnRenamed("event_type", "event"), card_changes]
    )
    return events.select(
        "user_id", PERSON_KEY, "brand", "event_date_time", "event", *PLAN_COLUMNS
    )


def build_account_intervals(account_changes: DataFrame) -> DataFrame:
    """Build the date intervals in which each person's latest creation or deletion is in effect, with its brand."""
    return build_end_of_day_intervals(
        account_changes,
        [PERSON_KEY],
        ["event_date_time", "event_id"],
        ["event_type", "brand"],
    )


def account_state_conditions() -> dict[str, Column]:
    """Map each account state metric to its condition on the output of ``build_account_intervals``."""
    event_type = F.col("event_type")
    return {
        "registered_users": event_type == "CREATED",
        "deregistered_users": event_type == "DELETED",
    }


def count_people(
    user_events: DataFrame, calendar: DataFrame, *, tenant_channel: str, today: date
) -> DataFrame:
    """Count registered and deregistered people per day and brand."""
    intervals = build_account_intervals(
        filter_tenant_account_changes(user_events, tenant_channel)
    )
    return compute_daily_totals(
        intervals, ["brand"], account_state_conditions(), calendar, today
    )


def _build_membership_intervals(card_changes: DataFrame) -> DataFrame:
    """Build the date intervals in which a person's latest change in a plan is in effect. Removals sort last on ties."""
    return build_end_of_day_intervals(
        card_changes.withColumn("is_removal", F.col("event") == CARD_REMOVED),
        keys=[PERSON_KEY, "loyalty_plan_name"],
        order=["event_date_time", "is_removal", "event_id"],
        carry=["is_removal", "brand", "loyalty_plan_company"],
    )


def count_plan_members(
    card_changes: DataFrame, calendar: DataFrame, *, today: date
) -> DataFrame:
    """Count daily registrations and removals per brand and plan, joined with end-of-day membership totals."""
    changes = card_changes.dropna(subset="loyalty_plan_name")
    daily_counts = changes.groupBy(
        F.to_date("event_date_time").alias("date"), "brand", *PLAN_COLUMNS
    ).agg(
        F.count_if(F.col("event") == CARD_REGISTERED).alias("daily_registrations"),
        F.count_if(F.col("event") == CARD_REMOVED).alias("daily_deregistrations"),
    )
    state_conditions = {
        "registered_users": ~F.col("is_removal"),
        "deregistered_users": F.col("is_removal"),
    }
    return outer_join_counts(
        filter_to_report_dates(daily_counts, calendar, today),
        compute_daily_totals(
            _build_membership_intervals(changes),
            ["brand", *PLAN_COLUMNS],
            state_conditions,
            calendar,
            today,
        ),
        on=["date", "brand", "loyalty_plan_name"],
        label="loyalty_plan_company",
    )


def count_people_with_cards(
    card_changes: DataFrame, calendar: DataFrame, *, today: date
) -> DataFrame:
    """Count distinct cardholders per day and brand.

    Each person's intervals are first merged across plans, so the exact distinct count reduces to a sum.
    """
    active_intervals = _build_membership_intervals(card_changes).filter(
        ~F.col("is_removal")
    )
    merged_intervals = sum_overlapping_intervals(
        active_intervals, ["brand", PERSON_KEY], {}
    )
    return compute_daily_totals(
        merged_intervals,
        ["brand"],
        {"total_lc_users_count": F.col(PERSON_KEY).isNotNull()},
        calendar,
        today,
    )


TENANT_CARD_CHANGES = View(
    "tenant_card_changes",
    own_card_changes,
    (CARD_CHANGES, staging.KNOWN_USERS, staging.CARDS),
    ("tenant_channel",),
    shared=True,
)
TENANT_USER_EVENTS = View(
    "tenant_user_events",
    log_events,
    (staging.USER_EVENTS, TENANT_CARD_CHANGES),
    ("tenant_channel",),
)
TENANT_USER_SNAPSHOT = Mart(
    "tenant_user_snapshot",
    count_people,
    (staging.CREATIONS_AND_DELETIONS, staging.CALENDAR),
    ("tenant_channel", "today"),
    schema="tenant",
    table="user_snapshot",
    control="registered_users",
)
TENANT_PLAN_SNAPSHOT = Mart(
    "tenant_plan_snapshot",
    count_plan_members,
    (TENANT_CARD_CHANGES, staging.CALENDAR),
    ("today",),
    schema="tenant",
    table="user_loyalty_plan_snapshot",
)
TENANT_USERS_WITH_CARDS = Mart(
    "tenant_users_with_cards",
    count_people_with_cards,
    (TENANT_CARD_CHANGES, staging.CALENDAR),
    ("today",),
    schema="tenant",
    table="user_with_loyalty_cards",
)


def tenant_user_events(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tenant's log of account changes, card registrations and card removals."""
    return FrameRegistry(spark, source_dir, settings)[TENANT_USER_EVENTS]


def tenant_user_snapshot(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish counts of the tenant's registered and deregistered people per day and brand."""
    return publish(TENANT_USER_SNAPSHOT, spark, source_dir, settings, warehouse)


def tenant_plan_snapshot(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the tenant's daily plan registrations and removals with end-of-day membership totals."""
    return publish(TENANT_PLAN_SNAPSHOT, spark, source_dir, settings, warehouse)


def tenant_users_with_cards(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the tenant's distinct cardholder count per day and brand."""
    return publish(TENANT_USERS_WITH_CARDS, spark, source_dir, settings, warehouse)
