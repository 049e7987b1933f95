"""Card-add journey metrics and the attempt funnel for the tenant's users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.models.cards import (
    EVENT_SUFFIXES,
    classify_journey,
    journey_state_conditions,
    journey_step_conditions,
)
from stampbook.models.members import PLAN_COLUMNS, with_plan
from stampbook.models.tenant import PERSON_KEY
from stampbook.operators.daily import (
    compute_daily_totals,
    filter_to_report_dates,
    outer_join_counts,
)
from stampbook.operators.ordered import (
    order_by_time,
    with_lag_lead,
    with_running_aggregates,
)
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sinks.work import materialize
from stampbook.sources import tables

# Events that match on these columns are deduplicated into one step, even if their event IDs differ.
_STEP_DEDUP_KEYS = (
    PERSON_KEY,
    "user_id",
    "brand",
    "loyalty_card_id",
    "event_date_time",
    "is_removal",
    "event_type",
    "auth_type",
)
_STEP_ORDER = ("event_date_time", "is_removal", "event_id")
_GROUP_KEYS = ("brand", *PLAN_COLUMNS)
_FUNNEL_KEYS = ("auth_type", "loyalty_plan_name")

# Maps each report total to the metric it sums across the join and link journeys.
_COMBINED_JOURNEY_METRICS = {
    "registered_users": "success_state",
    "deregistered_users": "removed_state",
    "daily_registrations": "successful",
    "daily_deregistrations": "delete",
}


def report_journeys(
    card_adds: DataFrame,
    card_removals: DataFrame,
    known_users: DataFrame,
    cards: DataFrame,
    calendar: DataFrame,
    *,
    tenant_channel: str,
    today: date,
) -> DataFrame:
    """Compute the tenant's state counts, step counts and distinct people per step, by day, brand and non-null plan."""
    removals = card_removals.withColumns(
        {"is_removal": F.lit(True), "event_type": F.lit("DELETE")}
    )
    card_events = union_all(
        [card_adds.withColumn("is_removal", F.lit(False)), removals]
    )
    tenant_events = card_events.filter(F.col("channel") == tenant_channel).select(
        *_STEP_DEDUP_KEYS, "event_id"
    )

    def count_split_steps(split: SkewSplit) -> DataFrame:
        plan_events = with_plan(
            staging.of_users(split.thin(tenant_events), known_users), cards
        ).dropna(subset="loyalty_plan_name")
        return _count_steps_per_person(split.gather(plan_events), split.is_hot)

    # Pre-aggregating by person gives all eight distinct counts in one pass. The result has only a few rows per day.
    step_counts = materialize(
        union_all(map(count_split_steps, detect_skew_splits(PERSON_KEY, tenant_events)))
        .groupBy("date", *_GROUP_KEYS, "add_journey", "event_type")
        .agg(
            F.sum("taken").alias("steps"),
            F.count(F.when(F.col("taken") > 0, F.col(PERSON_KEY))).alias("people"),
            F.sum(F.col("taken") - F.col("ended")).alias("change"),
        )
    )
    daily_counts = filter_to_report_dates(
        _pivot_daily_steps(step_counts), calendar, today
    )
    state_counts = _compute_running_state_counts(step_counts, calendar, today)
    report = outer_join_counts(
        daily_counts,
        state_counts,
        on=["date", "brand", "loyalty_plan_name"],
        label="loyalty_plan_company",
    )
    return report.select(
        *dict.fromkeys(state_counts.columns + daily_counts.columns),
        *(
            (F.col(f"join_{metric}") + F.col(f"link_{metric}")).alias(name)
            for name, metric in _COMBINED_JOURNEY_METRICS.items()
        ),
    )


def _pivot_daily_steps(step_counts: DataFrame) -> DataFrame:
    """Pivot step counts, then distinct person counts, into one column per journey and event type."""
    return (
        step_counts.filter(F.col("steps") > 0)
        .groupBy("date", *_GROUP_KEYS)
        .agg(
            *(
                F.sum(F.when(condition, F.col(metric)).otherwise(0)).alias(
                    name + suffix
                )
                for metric, suffix in {"steps": "", "people": "_user"}.items()
                for name, condition in journey_step_conditions(EVENT_SUFFIXES).items()
            )
        )
    )


def _compute_running_state_counts(
    step_counts: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Count people in each state as a cumulative sum of deltas, omitting days with nobody in any state."""
    deltas = step_counts.withColumns(
        {"from_date": F.col("date"), "until_date": F.lit(None).cast("date")}
    )
    state_metrics = {
        name: F.when(condition, F.col("change"))
        for name, condition in journey_state_conditions(removal="DELETE").items()
    }
    running_totals = compute_daily_totals(
        deltas,
        _GROUP_KEYS,
        {**state_metrics, "any_state": F.col("change")},
        calendar,
        today,
    )
    return running_totals.filter(F.col("any_state") > 0).drop("any_state")


def _count_steps_per_person(events: DataFrame, is_hot: bool) -> DataFrame:
    """Count steps ``taken`` and steps ``ended`` (superseded by the next step) per person, day and step type."""
    ordering = order_by_time(
        [PERSON_KEY, "loyalty_plan_name"], *_STEP_ORDER, hot=is_hot
    )
    interval_endpoints = F.stack(
        F.lit(2), "event_date_time", F.lit(True), "next_event_date_time", F.lit(False)
    )
    return (
        with_lag_lead(
            _deduplicate_steps(events, is_hot), ordering, following=["event_date_time"]
        )
        .select("*", interval_endpoints.alias("at", "is_taken"))
        .dropna(subset="at")
        .groupBy(
            PERSON_KEY,
            F.to_date("at").alias("date"),
            *_GROUP_KEYS,
            "add_journey",
            "event_type",
        )
        .agg(
            F.count_if("is_taken").alias("taken"),
            F.count_if(~F.col("is_taken")).alias("ended"),
        )
    )


def _deduplicate_steps(events: DataFrame, is_hot: bool) -> DataFrame:
    """Deduplicate events into steps and classify each step's journey.

    A removal is kept only if it immediately follows a success for the same person and card, and it
    inherits the journey of that success.
    """
    steps = events.groupBy(*_STEP_DEDUP_KEYS, *PLAN_COLUMNS).agg(
        F.min("event_id").alias("event_id")
    )
    ordering = order_by_time(["loyalty_card_id", PERSON_KEY], *_STEP_ORDER, hot=is_hot)
    auth_type = F.when(F.col("is_removal"), F.col("previous_auth_type")).otherwise(
        F.col("auth_type")
    )
    return (
        with_lag_lead(steps, ordering, previous=["event_type", "auth_type"])
        .filter(~F.col("is_removal") | (F.col("previous_event_type") == "SUCCESS"))
        .select(
            PERSON_KEY,
            "brand",
            *PLAN_COLUMNS,
            *_STEP_ORDER,
            "event_type",
            classify_journey(auth_type).alias("add_journey"),
        )
    )


def count_attempts(
    card_adds: DataFrame,
    known_users: DataFrame,
    *,
    tenant_channel: str,
    trial_plans: Sequence[str],
) -> DataFrame:
    """Count the runs that succeed or drop off at each attempt number, per auth type and plan.

    A run is a person's steps in a plan up to and including a success; the next step starts a new run.
    Each failure or success counts as an attempt. ``total`` is the number of runs that reached that attempt.
    """
    plan = F.col("loyalty_plan_name")
    tenant_adds = card_adds.filter(
        (F.col("channel") == tenant_channel)
        & plan.isNotNull()
        & ~plan.isin(*trial_plans)
    )
    steps = staging.of_users(tenant_adds, known_users)
    runs = union_all(
        _runs(split.gather(steps), split.is_hot)
        for split in detect_skew_splits(PERSON_KEY, tenant_adds)
    )
    outcome_counts = runs.groupBy("attempt", *_FUNNEL_KEYS).agg(
        F.count_if(F.col("wins") == 1).alias("successes"),
        F.count_if(F.col("wins") == 0).alias("end_state"),
    )
    attempt_desc_window = Window.partitionBy(*_FUNNEL_KEYS).orderBy(F.desc("attempt"))
    funnel = outcome_counts.withColumn(
        "total",
        F.sum(F.col("successes") + F.col("end_state")).over(attempt_desc_window),
    )
    return funnel.withColumns(
        {
            "failures": F.col("total") - F.col("successes"),
            "success_rate": F.try_divide("successes", "total"),
            "drop_off_rate": F.try_divide("end_state", "total"),
        }
    )


def _runs(steps: DataFrame, is_hot: bool) -> DataFrame:
    """Sessionize steps into one row per run, with its attempt count (``attempt``) and success count (``wins``)."""
    event_type = F.col("event_type")
    counts_by_timestamp = steps.groupBy(
        PERSON_KEY, "loyalty_plan", *_FUNNEL_KEYS, "event_date_time"
    ).agg(
        F.count_if(event_type == "SUCCESS").alias("wins"),
        F.count_if(event_type == "FAILED").alias("losses"),
        F.bool_or(event_type != "SUCCESS").alias("has_other_steps"),
    )
    ordering = order_by_time(
        [PERSON_KEY, "loyalty_plan", "auth_type"], "event_date_time", hot=is_hot
    )
    running_counts = with_running_aggregates(
        counts_by_timestamp, ordering, sums={"wins_so_far": F.col("wins")}
    )
    # A success ends its run, so other steps with the same timestamp belong to the next run.
    run_segments = F.expr(
        "stack(2, wins > 0, wins_so_far - 1, wins, wins, has_other_steps, wins_so_far, 0L, losses)"
    )
    return (
        running_counts.select(
            PERSON_KEY,
            *_FUNNEL_KEYS,
            run_segments.alias("present", "run", "wins", "attempts"),
        )
        .filter("present")
        .groupBy(PERSON_KEY, *_FUNNEL_KEYS, "run")
        .agg(F.sum("attempts").alias("attempt"), F.sum("wins").alias("wins"))
    )


TENANT_CARD_JOURNEYS = Mart(
    "tenant_card_journeys",
    report_journeys,
    (
        staging.TENANT_ADDS,
        tables.CARD_REMOVALS,
        staging.KNOWN_USERS,
        staging.CARDS,
        staging.CALENDAR,
    ),
    ("tenant_channel", "today"),
    schema="tenant",
    table="lc_links_joins",
)
ATTEMPT_FUNNEL = Mart(
    "attempt_funnel",
    count_attempts,
    (staging.TENANT_ADDS, staging.KNOWN_USERS),
    ("tenant_channel", "trial_plans"),
    schema="tenant",
    table="user_funnel",
)


def tenant_card_journeys(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish daily state, step and distinct person counts for the tenant's join and link journeys."""
    return publish(TENANT_CARD_JOURNEYS, spark, source_dir, settings, warehouse)


def attempt_funnel(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the tenant's card-add funnel, with successes and drop-offs at each attempt number."""
    return publish(ATTEMPT_FUNNEL, spark, source_dir, settings, warehouse)
