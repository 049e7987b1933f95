"""Models for the two journeys that add a card to a wallet: joining a plan, and linking an existing membership."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.models.members import MEMBERS, PLAN_COLUMNS, with_plan
from stampbook.operators.daily import compute_daily_totals, build_end_of_day_intervals
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import order_by_time, with_lag_lead
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.plans.build import publish
from stampbook.plans.model import FrameRegistry, Mart, View
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables

# The auth types that make up each journey.
JOIN_AUTH_TYPES = ("JOIN", "REGISTER")
LINK_AUTH_TYPES = ("AUTH", "ADD AUTH")

# Maps each journey event type to the suffix of its count column.
EVENT_SUFFIXES = {
    "REQUEST": "request_pending",
    "FAILED": "failed",
    "SUCCESS": "successful",
    "DELETE": "delete",
}

# The journey log event types that set a user's state.
_STATE_EVENT_TYPES = ("SUCCESS", "FAILED", "REQUEST", "REMOVED")

# State is tracked per user, journey and plan.
_STATE_KEYS = ("user_id", "add_journey", "loyalty_plan_name")


def classify_journey(auth_type: Column) -> Column:
    """Map an auth type to JOIN or LINK, or to null if it belongs to neither journey."""
    return F.when(auth_type.isin(*JOIN_AUTH_TYPES), "JOIN").when(
        auth_type.isin(*LINK_AUTH_TYPES), "LINK"
    )


def journey_step_conditions(suffixes: Mapping[str, str]) -> dict[str, Column]:
    """Map count column names to filter conditions, for both journeys and each event type in ``suffixes``."""
    return {
        f"{journey.lower()}_{suffix}": (F.col("add_journey") == journey)
        & (F.col("event_type") == event_type)
        for journey in ("JOIN", "LINK")
        for event_type, suffix in suffixes.items()
    }


def journey_state_conditions(removal: str) -> dict[str, Column]:
    """Like ``journey_step_conditions``, but for the resulting states; ``removal`` is the removal event type."""
    states = {
        "SUCCESS": "success",
        "FAILED": "failed",
        "REQUEST": "pending",
        removal: "removed",
    }
    return journey_step_conditions(
        {event_type: f"{state}_state" for event_type, state in states.items()}
    )


def _filter_journey_adds(card_adds: DataFrame) -> DataFrame:
    return card_adds.filter(
        F.col("auth_type").isin(*JOIN_AUTH_TYPES, *LINK_AUTH_TYPES)
    ).withColumn("add_journey", classify_journey(F.col("auth_type")))


def _build_journey_steps(card_adds: DataFrame, card_removals: DataFrame) -> DataFrame:
    """Build the journey log rows without deduplicating adds or filtering out unknown users."""
    join_keys = ["loyalty_card_id", "channel", "user_id"]
    columns = ["add_journey", "event_id", "event_date_time", "event_type", *join_keys]
    adds = _filter_journey_adds(card_adds)
    attempted_journeys = adds.select(*join_keys, "add_journey").dropna().distinct()
    removals = card_removals.select(
        "event_id", "event_date_time", F.lit("REMOVED").alias("event_type"), *join_keys
    )
    matched_removals = lookup_join(
        removals.distinct(), attempted_journeys, join_keys, "inner"
    )
    return adds.select(*columns).unionByName(matched_removals.select(*columns))


def log_journeys(
    card_adds: DataFrame, card_removals: DataFrame, known_users: DataFrame
) -> DataFrame:
    """Return the deduplicated steps of both journeys. A removal belongs to each journey that tried to add the card."""
    return staging.of_users(
        _build_journey_steps(card_adds, card_removals).distinct(), known_users
    )


def one_journey(journey_log: DataFrame, journey: str) -> DataFrame:
    """Filter the log to either the JOIN or the LINK journey."""
    return journey_log.filter(F.col("add_journey") == journey).drop("add_journey")


def count_daily_events(
    card_adds: DataFrame, card_removals: DataFrame, members: DataFrame, cards: DataFrame
) -> DataFrame:
    """Count journey steps per day, brand and plan.

    A removal counts once for every step with the same user and card, in that step's journey. Those steps
    are pre-aggregated into a weight for the removal to avoid join fan-out.
    """
    join_keys = ["loyalty_card_id", "user_id"]
    columns = [
        *join_keys,
        F.to_date("event_date_time").alias("date"),
        "add_journey",
        "event_type",
        "events",
    ]
    adds = _filter_journey_adds(card_adds).dropna(subset=join_keys)
    step_counts = adds.groupBy(*join_keys).agg(
        *(
            F.count_if(F.col("add_journey") == journey).alias(journey)
            for journey in ("JOIN", "LINK")
        )
    )
    removals = (
        lookup_join(card_removals, step_counts, join_keys, "inner")
        .unpivot(
            [*join_keys, "event_date_time"], ["JOIN", "LINK"], "add_journey", "events"
        )
        .withColumn("event_type", F.lit("DELETE"))
    )
    events = (
        adds.withColumn("events", F.lit(1))
        .select(*columns)
        .unionByName(removals.select(*columns))
        .filter(F.col("event_type").isin(*EVENT_SUFFIXES) & (F.col("events") > 0))
    )
    counts = [
        F.sum(F.when(condition, F.col("events")).otherwise(0)).alias(name)
        for name, condition in journey_step_conditions(EVENT_SUFFIXES).items()
    ]
    return (
        lookup_join(
            with_plan(events, cards).dropna(subset="loyalty_plan_name"),
            members,
            "user_id",
            "inner",
        )
        .withColumn("brand", F.explode("brands"))
        .groupBy("date", "brand", *PLAN_COLUMNS)
        .agg(*counts)
    )


def count_daily_states(
    card_adds: DataFrame,
    card_removals: DataFrame,
    members: DataFrame,
    cards: DataFrame,
    calendar: DataFrame,
    *,
    today: date,
) -> DataFrame:
    """Count users per day, brand and plan by their latest state in each journey.

    Three quirks of the dashboards' definition are preserved so that published figures do not change:
    only the latest state change is reported, never earlier states; that state ends a day early if any
    later step follows; and users with several brands are excluded, because each step is duplicated per
    brand and each duplicate immediately ends the previous one's state.
    """
    single_brand = members.filter(F.size("brands") == 1).select(
        "user_id", F.get("brands", 0).alias("brand")
    )
    raw_steps = _build_journey_steps(card_adds, card_removals)

    def get_latest_changes(split: SkewSplit) -> DataFrame:
        steps = with_plan(split.thin(raw_steps), cards).dropna(
            subset="loyalty_plan_name"
        )
        return split.join(
            _get_latest_state_change(split.gather(steps), split.is_hot),
            single_brand,
            "inner",
        )

    states = (
        union_all(
            map(
                get_latest_changes,
                detect_skew_splits("user_id", card_adds, card_removals),
            )
        )
        .filter(F.col("event_type").isin(*_STATE_EVENT_TYPES))
        .withColumn("from_date", F.to_date("event_date_time"))
        .withColumn("until_date", F.date_sub(F.to_date("next_event_date_time"), 1))
    )
    return compute_daily_totals(
        states,
        ["brand", *PLAN_COLUMNS],
        journey_state_conditions(removal="REMOVED"),
        calendar,
        today,
    )


def _get_latest_state_change(steps: DataFrame, is_hot: bool) -> DataFrame:
    """Return the latest step per state key whose event type differs from the previous step's.

    A removal only qualifies if it has a previous step and that step is not a failure.
    """
    windowed = with_lag_lead(
        steps.drop("loyalty_card_id", "channel").distinct(),
        order_by_time(
            _STATE_KEYS, "event_date_time", "event_id", "event_type", hot=is_hot
        ),
        previous=["event_type"],
        following=["event_date_time"],
    )
    event_type = F.col("event_type")
    previous_type = F.col("previous_event_type")
    is_state_change = ~event_type.eqNullSafe(previous_type) & (
        (event_type != "REMOVED") | (previous_type != "FAILED")
    )
    change = F.struct(
        "event_date_time",
        "event_id",
        "event_type",
        "loyalty_plan_company",
        "next_event_date_time",
    )
    latest = (
        windowed.filter(is_state_change)
        .groupBy(*_STATE_KEYS)
        .agg(F.max(change).alias("last"))
    )
    return latest.select(*_STATE_KEYS, "last.*")


def count_day_end_states(
    card_adds: DataFrame,
    card_removals: DataFrame,
    members: DataFrame,
    cards: DataFrame,
    calendar: DataFrame,
    *,
    today: date,
) -> DataFrame:
    """Count states like ``count_daily_states`` but without its quirks, so that historical figures stay stable.

    A user's state on each day comes from their latest step as of that day, and counts under each of their brands.
    """
    steps = _build_journey_steps(card_adds, card_removals).filter(
        F.col("event_type").isin(*_STATE_EVENT_TYPES)
    )
    intervals = build_end_of_day_intervals(
        with_plan(steps, cards).dropna(subset="loyalty_plan_name"),
        keys=_STATE_KEYS,
        order=["event_date_time", "event_id", "event_type"],
        carry=["event_type", "loyalty_plan_company"],
    )
    by_brand = intervals.join(members, "user_id").withColumn(
        "brand", F.explode("brands")
    )
    return compute_daily_totals(
        by_brand,
        ["brand", *PLAN_COLUMNS],
        journey_state_conditions(removal="REMOVED"),
        calendar,
        today,
    )


# Maps each column of the combined report to its source event or state count.
_COMBINED_COLUMNS = {
    "requested_links": "link_request_pending",
    "failed_links": "link_failed",
    "successful_links": "link_successful",
    "deleted_links": "link_delete",
    "requested_joins": "join_request_pending",
    "failed_joins": "join_failed",
    "successful_joins": "join_successful",
    "deleted_joins": "join_delete",
    "link_success_state": "link_success_state",
    "link_failed_state": "link_failed_state",
    "link_pending_state": "link_pending_state",
    "link_deleted_state": "link_removed_state",
    "join_success_state": "join_success_state",
    "join_failed_state": "join_failed_state",
    "join_pending_state": "join_pending_state",
    "join_deleted_state": "join_removed_state",
}


def combine_counts(events: DataFrame, states: DataFrame) -> DataFrame:
    """Join event and state counts. Company is not a join key, so companies sharing a plan name get mixed counts."""
    join_keys = ["date", "brand", "loyalty_plan_name"]
    company = "loyalty_plan_company"
    return (
        events.select(*join_keys, company)
        .unionByName(states.select(*join_keys, company))
        .distinct()
        .join(events.drop(company), join_keys, "left")
        .join(states.drop(company), join_keys, "left")
        .select(
            *join_keys,
            company,
            *(
                F.coalesce(count, F.lit(0)).alias(n)
                for n, count in _COMBINED_COLUMNS.items()
            ),
        )
    )


CARD_JOURNEY_LOG = View(
    "card_journey_log",
    log_journeys,
    (tables.CARD_ADDS, tables.CARD_REMOVALS, staging.KNOWN_USERS),
)
JOIN_JOURNEY_LOG = View(
    "join_journey_log", partial(one_journey, journey="JOIN"), (CARD_JOURNEY_LOG,)
)
LINK_JOURNEY_LOG = View(
    "link_journey_log", partial(one_journey, journey="LINK"), (CARD_JOURNEY_LOG,)
)
CARD_STATE_HISTORY = View(
    "card_state_history",
    count_day_end_states,
    (tables.CARD_ADDS, tables.CARD_REMOVALS, MEMBERS, staging.CARDS, staging.CALENDAR),
    ("today",),
)
CARD_DAILY_EVENTS = Mart(
    "card_daily_events",
    count_daily_events,
    (tables.CARD_ADDS, tables.CARD_REMOVALS, MEMBERS, staging.CARDS),
    schema="dashboards_anon",
    table="lc_joins_links",
    control="join_successful",
)
CARD_STATE_SNAPSHOT = Mart(
    "card_state_snapshot",
    count_daily_states,
    (tables.CARD_ADDS, tables.CARD_REMOVALS, MEMBERS, staging.CARDS, staging.CALENDAR),
    ("today",),
    schema="dashboards_anon",
    table="lc_joins_links_snapshot",
)
CARD_COUNTS_COMBINED = Mart(
    "card_counts_combined",
    combine_counts,
    (CARD_DAILY_EVENTS, CARD_STATE_SNAPSHOT),
    schema="dashboards_anon",
    table="lc_combined",
)


def card_journey_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated steps and removals of both the join and link journeys."""
    return FrameRegistry(spark, source_dir)[CARD_JOURNEY_LOG]


def join_journey_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated steps and removals of cards used to join a plan."""
    return FrameRegistry(spark, source_dir)[JOIN_JOURNEY_LOG]


def link_journey_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated steps and removals of cards that link an existing membership."""
    return FrameRegistry(spark, source_dir)[LINK_JOURNEY_LOG]


def card_state_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users by their journey state at the end of each day."""
    return FrameRegistry(spark, source_dir, settings)[CARD_STATE_HISTORY]


def card_daily_events(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish each journey's requests, failures, successes and removals per day, brand and plan."""
    return publish(CARD_DAILY_EVENTS, spark, source_dir, settings, warehouse)


def card_state_snapshot(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the number of users in each journey state per day, brand and plan."""
    return publish(CARD_STATE_SNAPSHOT, spark, source_dir, settings, warehouse)


def card_counts_combined(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the daily event counts and state counts in one table."""
    return publish(CARD_COUNTS_COMBINED, spark, source_dir, settings, warehouse)
