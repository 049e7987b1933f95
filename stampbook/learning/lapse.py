"""Predict churn among recent purchasers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.learning.classifier import fit_logistic_regression
from stampbook.operators.rows import union_all
from stampbook.operators.skew import detect_skew_splits
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

RECENT_DAYS = 90
HORIZON_DAYS = 30
_TRAINING_CUTOFFS = 6


def predict_churn(
    transactions: DataFrame, user_events: DataFrame, cutoff: date
) -> DataFrame:
    """For users who purchased in the 90 days before ``cutoff``, predict the ``risk`` of no purchase in the next 30.

    The model is trained on snapshots at earlier cut-offs, 30 days apart, whose labels were
    all known by ``cutoff``.
    """
    cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS * i) for i in range(_TRAINING_CUTOFFS + 1)
    ]
    day = F.to_date("event_date_time").alias("day")
    activity = (
        transactions.select("user_id", day, F.lit("PURCHASE").alias("event_type"))
        .unionByName(
            user_events.select("user_id", day, "event_type").filter(
                F.col("event_type") != "PURCHASE"
            )
        )
        .dropna()
    )
    split_histories = (
        _build_purchase_histories(split.gather(activity), cutoffs)
        for split in detect_skew_splits("user_id", activity)
    )
    histories = materialize(union_all(split_histories))
    risk = fit_logistic_regression(
        histories.filter(F.col("cutoff") < cutoff), _feature_columns(), "lapsed"
    )
    return histories.filter(F.col("cutoff") == cutoff).select(
        "user_id", "days_since_last", "lapsed", risk.alias("risk")
    )


def _build_purchase_histories(activity: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Return one row per cut-off and recent purchaser, with point-in-time features and the ``lapsed`` label."""
    active_days = (
        activity.distinct()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff", "day"))
    )

    def event_age(event_type: str, lookback_days: int | None = None) -> Column:
        in_window = (
            F.col("age").between(1, lookback_days)
            if lookback_days
            else F.col("age") >= 1
        )
        return F.when((F.col("event_type") == event_type) & in_window, F.col("age"))

    purchased_in_horizon = (F.col("event_type") == "PURCHASE") & F.col("age").between(
        1 - HORIZON_DAYS, 0
    )
    histories = active_days.groupBy("user_id", "cutoff").agg(
        F.min(event_age("PURCHASE")).alias("days_since_last"),
        F.max(event_age("PURCHASE")).alias("days_since_first"),
        F.count(event_age("PURCHASE")).alias("purchase_days"),
        F.count(event_age("PURCHASE", RECENT_DAYS)).alias("recent_purchase_days"),
        F.min(event_age("REFRESH")).alias("days_since_visit"),
        F.count(event_age("REFRESH", RECENT_DAYS)).alias("recent_visit_days"),
        F.min(event_age("CREATED")).alias("days_since_created"),
        F.min(event_age("DELETED")).alias("days_since_deleted"),
        (~F.bool_or(purchased_in_horizon)).alias("lapsed"),
    )
    return histories.filter(F.col("days_since_last") <= RECENT_DAYS)


def _feature_columns() -> list[Column]:
    recency = F.col("days_since_last")
    purchase_rate = F.col("purchase_days") / (
        F.col("days_since_first") - recency + HORIZON_DAYS
    )
    return [
        recency,
        F.log(recency),
        F.log(purchase_rate),
        F.log1p(purchase_rate * recency),
        F.log("purchase_days"),
        F.log("recent_purchase_days"),
        F.log1p("recent_visit_days"),
        F.least(recency, "days_since_visit"),
        F.col("days_since_deleted")
        == F.least("days_since_deleted", "days_since_created"),
    ]


@leaves_only_its_result
def lapse_risk_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    held_out_months: int = 1,
) -> DataFrame:
    """Predict which recent purchasers will make no purchase in the 30 days from the cut-off."""
    transactions, user_events = (
        source.read(spark, source_dir)
        for source in (tables.TRANSACTIONS, tables.USER_EVENTS)
    )
    return predict_churn(
        transactions, user_events, settings.month_start(held_out_months)
    )
