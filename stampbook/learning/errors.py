"""Predict which card errors will resolve on their own, so that support can prioritise the rest."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import DAY, MICROSECOND, timestamp_ntz_literal
from stampbook.learning.classifier import fit_logistic_regression, with_log_odds
from stampbook.models.errors import with_status
from stampbook.operators.periods import with_period_sums
from stampbook.operators.skew import detect_skew_splits
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

RESOLUTION_PERIOD = timedelta(weeks=1)


def predict_resolutions(
    status_changes: DataFrame, statuses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """For each error in the date range, predict the ``probability`` that the user's card succeeds within a week.

    Features are the status, the plan and the card's prior error and success counts. The model is trained only on
    errors whose resolution period ended before ``start_date``.
    """
    errors = materialize(_build_error_features(status_changes, statuses))
    is_training = F.col("event_date_time") + F.lit(
        RESOLUTION_PERIOD
    ) < timestamp_ntz_literal(start_date)
    encoded = errors
    for category_col in ("status_id", "loyalty_plan_id"):
        encoded = with_log_odds(
            encoded, errors.filter(is_training), category_col, "resolved"
        )
    features = [
        F.col("status_id_odds"),
        F.col("loyalty_plan_id_odds"),
        F.log1p("errors_before"),
        F.log1p("errors_last_week"),
        F.col("successes_before") > 0,
    ]
    probability = fit_logistic_regression(
        encoded.filter(is_training), features, "resolved"
    )
    return encoded.filter(
        F.to_date("event_date_time").between(start_date, end_date)
    ).select("event_id", "status_id", "resolved", probability.alias("probability"))


def _build_error_features(status_changes: DataFrame, statuses: DataFrame) -> DataFrame:
    user_card_keys = ["user_id", "loyalty_card_id"]
    is_error, is_success = (
        F.col("status_type") == status_type for status_type in ("Error", "Success")
    )
    events = (
        with_status(
            status_changes.dropna(subset=user_card_keys), statuses, "status_type"
        )
        .filter(is_error | is_success)
        .withColumnRenamed("to_status_id", "status_id")
        .select(
            *user_card_keys,
            "event_id",
            "event_date_time",
            "loyalty_plan_id",
            "status_id",
            "status_type"
        )
        .distinct()
    )
    errors = with_period_sums(
        events.filter(is_error),
        "event_date_time",
        events,
        keys=user_card_keys,
        sums={"errors": is_error.cast("int"), "successes": is_success.cast("int")},
        periods={
            "before": (None, timedelta()),
            "last_week": (-RESOLUTION_PERIOD, timedelta()),
            "next_week": (MICROSECOND, RESOLUTION_PERIOD + MICROSECOND),
        },
        lanes=detect_skew_splits("user_id", status_changes),
    )
    return errors.withColumn("resolved", F.col("successes_next_week") > 0)


@leaves_only_its_result
def error_resolution_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    held_out_months: int = 6,
) -> DataFrame:
    """Predict at error time whether a card error will resolve within a week, for errors up to yesterday."""
    status_changes, statuses = (
        source.read(spark, source_dir)
        for source in (tables.STATUS_CHANGES, tables.STATUSES)
    )
    return predict_resolutions(
        status_changes,
        statuses,
        settings.month_start(held_out_months),
        settings.today - DAY,
    )
