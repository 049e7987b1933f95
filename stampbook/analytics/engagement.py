"""User engagement reports: onboarding, retention, growth and lifecycle transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.time import truncate_to_month
from stampbook.models.lifecycle import ACTIVITY, PLAN_STATUS_CHANGE
from stampbook.operators.daily import compute_daily_totals
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.plans.model import FrameRegistry
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables


def summarise_transitions(changes: DataFrame) -> DataFrame:
    """Count status transitions per month and plan, with their share of all transitions from the same status."""
    origin_cols = [
        "report_month",
        "loyalty_plan",
        "loyalty_plan_company",
        "previous_status",
    ]
    transitions = (
        changes.dropna(subset="previous_status")
        .withColumn("report_month", truncate_to_month("status_from_date"))
        .groupBy(*origin_cols, "current_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            F.avg("days_in_previous_status").alias("mean_days_before"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy(*origin_cols)
    )
    return transitions.select(
        *origin_cols,
        "current_status",
        "transitions",
        "users",
        share.alias("share"),
        "mean_days_before",
    )


def compute_cohort_retention(
    user_events: DataFrame, transactions: DataFrame, today: date
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that transacts in each complete month, from sign-up onwards."""
    month = truncate_to_month("event_date_time")
    current_month = F.lit(today.replace(day=1))
    cohorts = (
        user_events.filter((F.col("event_type") == "CREATED") & (month < current_month))
        .groupBy("user_id")
        .agg(F.min(month).alias("cohort_month"))
    )
    active_counts = (
        transactions.select("user_id", month.alias("month"))
        .distinct()
        .join(cohorts, "user_id")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between(current_month, "cohort_month").cast("int") - 1
    )
    return (
        cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("months_since", F.explode(month_offsets))
        .join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna(0, "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_recent_purchasers(
    transactions: DataFrame,
    calendar: DataFrame,
    today: date,
    periods: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Count exact distinct purchasers per merchant and day over rolling windows of ``periods`` days.

    Each purchase date opens an interval that ends when the period expires or at the user's next purchase date,
    whichever is first. A user's intervals never overlap, so the distinct count reduces to a sum.
    """
    user_window = Window.partitionBy("provider_slug", "user_id").orderBy("from_date")
    intervals = (
        transactions.select(
            "provider_slug", "user_id", F.to_date("event_date_time").alias("from_date")
        )
        .dropna()
        .distinct()
        .withColumn("next_day", F.lead("from_date").over(user_window))
        .withColumn("period", F.explode(F.lit(list(periods))))
        .withColumn(
            "until_date", F.least("next_day", F.date_add("from_date", "period"))
        )
    )
    count_conditions = {f"users_{days}d": F.col("period") == days for days in periods}
    return compute_daily_totals(
        intervals, ["provider_slug"], count_conditions, calendar, today
    )


def compute_growth_accounting(purchases: DataFrame, today: date) -> DataFrame:
    """Count new, retained, returned and lost purchasers per merchant and complete month.

    ``lost_users`` purchased in the previous month but not in this one, so the monthly change in ``active_users``
    equals new plus returned minus lost. Only positive amounts count, so a refund does not make a user active.
    """
    month = F.col("report_month")
    current_month = today.replace(day=1)
    user_window = Window.partitionBy("provider_slug", "user_id").orderBy(month)
    prev_active_month = F.lag(month).over(user_window)
    next_month = F.add_months(month, 1)
    active_status = (
        F.when(prev_active_month.isNull(), "new")
        .when(F.add_months(prev_active_month, 1) == month, "retained")
        .otherwise("returned")
    )
    churn_status = F.when(
        ~F.lead(month).over(user_window).eqNullSafe(next_month), "lost"
    )
    stacked_statuses = F.stack(
        F.lit(2), month, "arrival", next_month, "departure"
    ).alias("report_month", "move")
    statuses = ("new", "retained", "returned", "lost")
    return (
        purchases.filter(F.col("spend_amount") > 0)
        .select(
            "provider_slug",
            "user_id",
            truncate_to_month("event_date_time").alias("report_month"),
        )
        .dropna()
        .distinct()
        .withColumns({"arrival": active_status, "departure": churn_status})
        .select("provider_slug", stacked_statuses)
        .filter(F.col("move").isNotNull() & (month < current_month))
        .groupBy(month, "provider_slug")
        .agg(
            F.count_if(F.col("move") != "lost").alias("active_users"),
            *(
                F.count_if(F.col("move") == status).alias(f"{status}_users")
                for status in statuses
            ),
        )
    )


def build_onboarding_funnel(
    user_events: DataFrame, card_adds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count users who request a card, add one and purchase, in that order, per sign-up month and channel."""
    event_time = F.col("event_date_time")
    event_type = F.col("event_type")
    cohort_cols = ["signup_month", "channel"]
    stage_users = (
        user_events.filter(event_type == "CREATED")
        .groupBy("user_id")
        .agg(
            F.min(event_time).alias("reached_at"),
            F.min_by("channel", F.struct(event_time, "event_id")).alias("channel"),
        )
        .withColumns(
            {
                "signed_up": F.to_date("reached_at"),
                "signup_month": truncate_to_month("reached_at"),
            }
        )
    )
    users_by_stage = {"created": stage_users}
    events_by_stage = {
        "requested": card_adds.filter(event_type == "REQUEST"),
        "added": card_adds.filter(event_type == "SUCCESS"),
        "purchased": transactions,
    }
    for stage, events in events_by_stage.items():
        stage_users = users_by_stage[stage] = (
            lookup_join(
                events.select("user_id", event_time), stage_users, "user_id", "inner"
            )
            .filter(event_time >= F.col("reached_at"))
            .groupBy("user_id", "signed_up", *cohort_cols)
            .agg(F.min(event_time).alias("reached_at"))
        )
    days_since_signup = F.datediff(F.to_date("reached_at"), "signed_up")
    return (
        union_all(
            users.withColumn("stage", F.lit(stage))
            for stage, users in users_by_stage.items()
        )
        .groupBy(*cohort_cols)
        .agg(
            *(
                F.count_if(F.col("stage") == stage).alias(stage)
                for stage in users_by_stage
            ),
            F.avg(F.when(F.col("stage") == "purchased", days_since_signup)).alias(
                "mean_days_to_purchase"
            ),
        )
    )


@leaves_only_its_result
def lifecycle_transitions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report member status transitions per month and plan, with the mean time spent in the previous status."""
    frames = FrameRegistry(spark, source_dir, settings)
    frames[ACTIVITY] = materialize(frames[ACTIVITY], partition_by=ACTIVITY.split_by)
    return summarise_transitions(frames[PLAN_STATUS_CHANGE])


def cohort_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly purchase retention for each monthly sign-up cohort."""
    user_events = tables.USER_EVENTS.read(spark, source_dir)
    return compute_cohort_retention(
        user_events, tables.TRANSACTIONS.read(spark, source_dir), settings.today
    )


def rolling_active_users(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct purchasers per merchant and day over rolling 1-, 7- and 30-day windows."""
    transactions = tables.TRANSACTIONS.read(spark, source_dir)
    return count_recent_purchasers(
        transactions, tables.CALENDAR.read(spark, source_dir), settings.today
    )


def purchaser_growth(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the monthly change in each merchant's purchasers into acquisition, reactivation and churn."""
    return compute_growth_accounting(
        get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir)), settings.today
    )


def onboarding_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how many new users go on to request a card, add one and make a purchase."""
    sources = (tables.USER_EVENTS, tables.CARD_ADDS, tables.TRANSACTIONS)
    return build_onboarding_funnel(
        *(source.read(spark, source_dir) for source in sources)
    )
