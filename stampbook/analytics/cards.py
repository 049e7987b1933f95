"""Card error, recovery and survival analysis per plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.models.errors import CARD_ERRORS, with_status
from stampbook.models.members import with_plan
from stampbook.operators import kernels
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import order_by_time, with_lag_lead
from stampbook.operators.quantiles import percentile, compute_exact_quantiles
from stampbook.operators.rows import union_all
from stampbook.operators.skew import detect_skew_splits
from stampbook.plans.model import FrameRegistry
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables


def summarise_errors(errors: DataFrame) -> DataFrame:
    """Aggregate card errors per plan and cause: counts, affected users, resolution rate and duration percentiles."""
    group_cols = ["loyalty_plan_name", "status_group", "status_rollup"]
    counts = errors.groupBy(*group_cols).agg(
        F.count("*").alias("errors"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("repeated_status").alias("repeated"),
        F.count_if("is_final_state").alias("still_open"),
        (F.count_if("is_resolved") / F.count("*")).alias("resolved_share"),
    )
    quantiles = {"median_seconds": percentile(50), "p90_seconds": percentile(90)}
    return lookup_join(
        counts,
        compute_exact_quantiles(errors, group_cols, "timediff_seconds", quantiles).drop(
            "size"
        ),
        group_cols,
    )


def estimate_survival(
    card_adds: DataFrame, card_removals: DataFrame, cards: DataFrame, today: date
) -> DataFrame:
    """Estimate each plan's Kaplan-Meier curve of days from card addition to removal. Cards still held are censored."""
    holding_keys = ["user_id", "loyalty_card_id"]
    event_time = F.col("event_date_time")
    on_or_before_today = F.to_date(event_time) <= today
    holdings = (
        card_adds.where((F.col("event_type") == "SUCCESS") & on_or_before_today)
        .dropna(subset=holding_keys)
        .groupBy(*holding_keys)
        .agg(F.min(event_time).alias("added"))
    )
    first_removals = (
        lookup_join(
            card_removals.where(on_or_before_today), holdings, holding_keys, "inner"
        )
        .where(event_time >= F.col("added"))
        .groupBy(*holding_keys)
        .agg(F.to_date(F.min(event_time)).alias("ended"))
    )
    days_held = F.datediff(F.coalesce("ended", F.lit(today)), F.to_date("added"))
    durations = (
        with_plan(
            holdings.join(first_removals, holding_keys, "left"),
            cards,
            "loyalty_plan_id",
        )
        .dropna(subset="loyalty_plan_id")
        .groupBy("loyalty_plan_id", days_held.alias("days"))
        .agg(F.count("*").alias("holdings"), F.count("ended").alias("removed"))
    )
    plan_window = Window.partitionBy("loyalty_plan_id")
    survival = F.product(1 - F.col("removed") / F.col("at_risk")).over(
        plan_window.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("holdings").over(plan_window.orderBy(F.desc("days")))
        )
        .where(F.col("removed") > 0)
        .select(
            "loyalty_plan_id", "days", "at_risk", "removed", survival.alias("survival")
        )
    )


def estimate_recovery(status_changes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Estimate the probability of eventually reaching success per plan and status, from observed transition rates.

    Spark aggregates transitions to one count per plan and status pair. Each plan's absorbing Markov chain is then
    solved exactly in a single task.
    """
    member_keys = ["user_id", "loyalty_plan_id"]
    events = status_changes.select(
        *member_keys, "event_date_time", "event_id", "to_status_id"
    ).dropna()
    events_with_next = union_all(
        with_lag_lead(
            split.gather(events).distinct(),
            order_by_time(member_keys, "event_date_time", "event_id", hot=split.is_hot),
            following=["to_status_id"],
        )
        for split in detect_skew_splits("user_id", events)
    )
    transition_counts = events_with_next.groupBy(
        "loyalty_plan_id", "to_status_id", "next_to_status_id"
    ).count()
    transitions = with_status(transition_counts, statuses, "status_type").select(
        F.col("loyalty_plan_id").alias("chain"),
        F.col("to_status_id").alias("state"),
        F.col("status_type").eqNullSafe("Success").alias("is_goal"),
        F.col("next_to_status_id").isNull().alias("is_last"),
        F.coalesce("next_to_status_id", "to_status_id").alias("next_state"),
        F.col("count").alias("moves"),
    )
    return (
        transitions.groupBy("chain")
        .applyInPandas(
            kernels.absorption_chances,
            "chain long, state long, observations long, chance double",
        )
        .toDF("loyalty_plan_id", "status_id", "observations", "success_probability")
    )


@leaves_only_its_result
def error_resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the card errors per plan and cause."""
    return summarise_errors(
        materialize(
            FrameRegistry(spark, source_dir)[CARD_ERRORS].drop("status_description")
        )
    )


def card_survival_curve(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the share of cards still held, by plan and days since they were added."""
    sources = (tables.CARD_ADDS, tables.CARD_REMOVALS, tables.CARDS)
    return estimate_survival(
        *(source.read(spark, source_dir) for source in sources), settings.today
    )


def status_recovery_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the probability that a card eventually reaches success, per plan and status."""
    return estimate_recovery(
        tables.STATUS_CHANGES.read(spark, source_dir),
        tables.STATUSES.read(spark, source_dir),
    )
