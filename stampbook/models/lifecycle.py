"""Lifecycle statuses (registered, active, inactive, dormant, removed) per user, and per user and plan.

The statuses match those implied by the user event timeline. The timeline itself is never built here,
because it replicates every visit for each earlier card registration. Those copies are tracked as a count
instead, and a hot user's events are reduced to a few per day before being shuffled to a single task.

Both lifecycles read one narrow activity table. A build scans the facts and detects hot users once, then
materializes the table partitioned by ``is_hot`` and ``kind`` so that downstream scans can prune partitions.
"""

from collections.abc import Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.models import staging, timeline
from stampbook.models.members import MEMBERS, PLAN_COLUMNS, with_plan
from stampbook.operators import lifecycle
from stampbook.operators.daily import compute_daily_totals
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit, flag_hot_keys, split_by_hot_flag
from stampbook.plans.build import publish
from stampbook.plans.model import Mart, View
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse

_PLAN_KEYS = ("loyalty_plan", "loyalty_plan_company")


def gather_activity(
    user_events: DataFrame, card_changes: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Union account, card and purchase events into a narrow table with ``kind`` and a per-user ``is_hot`` flag."""
    card_event_columns = ["user_id", "event_date_time", "event", "loyalty_card_id"]
    events_by_kind = {
        "account": user_events.select(
            "user_id", "event_date_time", "event_id", "event_type"
        ),
        "card": card_changes.select(*card_event_columns),
        "purchase": purchases.select(*card_event_columns),
    }
    return flag_hot_keys(
        "user_id",
        union_all(
            df.withColumn("kind", F.lit(kind)) for kind, df in events_by_kind.items()
        ),
    )


def track_users(
    activity: DataFrame, members: DataFrame, *, today: date, inactivity_days: int
) -> DataFrame:
    """Compute status changes for each user with a brand, from account creation to deletion."""
    keys = ["user_id"]

    def compute_split_changes(split: SkewSplit, split_activity: DataFrame) -> DataFrame:
        account_events = _filter_by_kind(split_activity, "account")
        purchases = _filter_by_kind(split_activity, "purchase")
        event_dfs = [
            timeline.get_effective_account_changes(account_events, split),
            timeline.get_app_visits(account_events),
            purchases,
        ]
        events = _deduplicate_with_counts(
            union_all(event_dfs).select("user_id", "event", "event_date_time"),
            keys,
            split,
        )
        registration_times = _first_two_registrations(
            _filter_by_kind(split_activity, "card"), keys
        )
        return lifecycle.compute_status_changes(
            _explode_by_brand(
                _replicate_visits(events.join(registration_times, "user_id", "left")),
                members,
            ),
            keys,
            opened=timeline.ACCOUNT_OPENED,
            closed=timeline.ACCOUNT_CLOSED,
            today=today,
            inactivity_days=inactivity_days,
            hot=split.is_hot,
        )

    return union_all(
        starmap(compute_split_changes, split_by_hot_flag("user_id", activity))
    )


def track_plan_members(
    activity: DataFrame,
    members: DataFrame,
    cards: DataFrame,
    *,
    today: date,
    inactivity_days: int
) -> DataFrame:
    """Compute per-plan status changes for users with a brand. A visit counts for all plans registered before it."""
    keys = ["user_id", *PLAN_COLUMNS]

    def compute_split_changes(split: SkewSplit, split_activity: DataFrame) -> DataFrame:
        card_events = with_plan(
            _filter_by_kind(split_activity, "card", "purchase"), cards
        ).dropna(subset=keys)
        registration_times = _first_two_registrations(
            with_plan(_filter_by_kind(split_activity, "card"), cards).dropna(
                subset=keys
            ),
            keys,
        )
        visits = (
            _deduplicate_with_counts(
                timeline.get_app_visits(_filter_by_kind(split_activity, "account")),
                ["user_id"],
                split,
            )
            .join(registration_times, "user_id")
            .filter(F.col("first_registration") < F.col("event_date_time"))
        )
        events = union_all(
            [
                _deduplicate_with_counts(card_events, keys, split),
                _replicate_visits(visits),
            ]
        )
        return lifecycle.compute_status_changes(
            _explode_by_brand(events, members).withColumnRenamed(
                "loyalty_plan_name", "loyalty_plan"
            ),
            ["user_id", *_PLAN_KEYS],
            opened=timeline.CARD_REGISTERED,
            closed=timeline.CARD_REMOVED,
            today=today,
            inactivity_days=inactivity_days,
            hot=split.is_hot,
        )

    return union_all(
        starmap(compute_split_changes, split_by_hot_flag("user_id", activity))
    )


def _filter_by_kind(activity: DataFrame, *kinds: str) -> DataFrame:
    return activity.filter(F.col("kind").isin(*kinds)).drop("kind", "is_hot")


def _deduplicate_with_counts(
    events: DataFrame, keys: Sequence[str], split: SkewSplit
) -> DataFrame:
    """Add a ``copies`` count, reducing hot users' events so that a regular join or window is safe from skew."""
    return (
        lifecycle.select_status_events(events, keys)
        if split.is_hot
        else events.withColumn("copies", F.lit(1))
    )


def _first_two_registrations(card_changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first and second registration timestamps. Spark applies the limit before the shuffle."""
    registrations = card_changes.filter(F.col("event") == timeline.CARD_REGISTERED)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("event_date_time")
    )
    first_two = registrations.withColumn("place", row_number).filter(
        F.col("place") <= 2
    )
    return first_two.groupBy(*keys).agg(
        F.min("event_date_time").alias("first_registration"),
        F.max(F.when(F.col("place") == 2, F.col("event_date_time"))).alias(
            "second_registration"
        ),
    )


def _replicate_visits(events: DataFrame) -> DataFrame:
    """Double ``copies`` for visits after the second registration.

    A visit counts once per earlier registration, but the status logic only distinguishes one copy from several.
    """
    is_replicated_visit = (F.col("event") == lifecycle.VISIT) & (
        F.col("second_registration") < F.col("event_date_time")
    )
    return events.withColumn(
        "copies", F.col("copies") * F.when(is_replicated_visit, 2).otherwise(1)
    )


def _explode_by_brand(events: DataFrame, members: DataFrame) -> DataFrame:
    return events.join(members, "user_id").withColumn("brand", F.explode("brands"))


def count_statuses(
    changes: DataFrame, calendar: DataFrame, *, today: date, inactivity_days: int
) -> DataFrame:
    """Count members in each status per day and brand, and per plan if ``changes`` has plan columns.

    New registrations count as inactive. Members whose registration is unknown or more recent than
    ``inactivity_days`` count as registered, but never as dormant.
    """
    status = F.col("current_status")
    is_dormancy_eligible = F.col("days_since_registration") >= inactivity_days
    return compute_daily_totals(
        changes.withColumnsRenamed(
            {"status_from_date": "from_date", "status_to_date": "until_date"}
        ),
        ["brand", *(key for key in _PLAN_KEYS if key in changes.columns)],
        {
            "active_state": status == lifecycle.ACTIVE,
            "inactive_state": status.isin(lifecycle.INACTIVE, lifecycle.REGISTRATION),
            "dormant_state": (status == lifecycle.DORMANT) & is_dormancy_eligible,
            "registered_users": status != lifecycle.REMOVED,
            "deregistered_users": status == lifecycle.REMOVED,
        },
        calendar,
        today,
    )


def count_plan_registrations(changes: DataFrame) -> DataFrame:
    """Count registrations and removals per day, brand and plan, omitting days with neither."""
    is_registration, is_removal = (
        F.col("current_status") == status
        for status in (lifecycle.REGISTRATION, lifecycle.REMOVED)
    )
    return (
        changes.filter(is_registration | is_removal)
        .groupBy(F.col("status_from_date").alias("date"), "brand", *_PLAN_KEYS)
        .agg(
            F.count_if(is_registration).alias("daily_registrations"),
            F.count_if(is_removal).alias("daily_deregistrations"),
        )
    )


ACTIVITY = View(
    "activity",
    gather_activity,
    (staging.USER_EVENTS, timeline.CARD_CHANGES, timeline.PURCHASES),
    split_by=("is_hot", "kind"),
)
USER_STATUS_CHANGE = Mart(
    "user_status_change",
    track_users,
    (ACTIVITY, MEMBERS),
    ("today", "inactivity_days"),
    schema="dashboards_non_anon",
    table="user_status",
)
PLAN_STATUS_CHANGE = Mart(
    "plan_status_change",
    track_plan_members,
    (ACTIVITY, MEMBERS, staging.CARDS),
    ("today", "inactivity_days"),
    schema="dashboards_non_anon",
    table="user_loyalty_plan_status",
)
USER_STATUS_SNAPSHOT = Mart(
    "user_status_snapshot",
    count_statuses,
    (USER_STATUS_CHANGE, staging.CALENDAR),
    ("today", "inactivity_days"),
    schema="dashboards_anon",
    table="user_status_snapshot",
)
PLAN_STATUS_SNAPSHOT = Mart(
    "plan_status_snapshot",
    count_statuses,
    (PLAN_STATUS_CHANGE, staging.CALENDAR),
    ("today", "inactivity_days"),
    schema="dashboards_anon",
    table="user_loyalty_plan_status_snapshot",
)
PLAN_DAILY_REGISTRATIONS = Mart(
    "plan_daily_registrations",
    count_plan_registrations,
    (PLAN_STATUS_CHANGE,),
    schema="dashboards_anon",
    table="user_loyalty_plan_status",
)


def user_status_change(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish every user's lifecycle status history."""
    return publish(USER_STATUS_CHANGE, spark, source_dir, settings, warehouse)


def plan_status_change(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish every user's lifecycle status history within each plan."""
    return publish(PLAN_STATUS_CHANGE, spark, source_dir, settings, warehouse)


def user_status_snapshot(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the number of users in each status per day and brand."""
    return publish(USER_STATUS_SNAPSHOT, spark, source_dir, settings, warehouse)


def plan_status_snapshot(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the number of members in each status per day, brand and plan."""
    return publish(PLAN_STATUS_SNAPSHOT, spark, source_dir, settings, warehouse)


def plan_daily_registrations(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish registration and deregistration counts per day, brand and plan."""
    return publish(PLAN_DAILY_REGISTRATIONS, spark, source_dir, settings, warehouse)
