"""Card errors with their duration and resolution status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    count_boundaries_crossed,
)
from stampbook.models import staging
from stampbook.models.members import MEMBERS, with_plan
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import order_by_time, with_lag_lead
from stampbook.operators.rows import deduplicate_with_counts, repeat_rows, union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse

_DURATION_UNITS = {
    "days": DAY,
    "hours": HOUR,
    "mins": MINUTE,
    "seconds": SECOND,
    "milliseconds": MILLISECOND,
}


def with_status(
    df: DataFrame, statuses: DataFrame, *columns: str, code: str = "to_status_id"
) -> DataFrame:
    """Add ``columns`` from the status lookup, joining on the ``code`` column. Unmatched codes get nulls."""
    return lookup_join(df, statuses.select(F.col("code").alias(code), *columns), code)


def trace_errors(
    status_changes: DataFrame, statuses: DataFrame, members: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return one row per error record and user brand, with repeat flag, resolution flags and duration.

    Statuses are ordered per user and plan, across all of the user's cards. An event's duplicate deliveries
    and per-brand copies are consecutive in that order, so all but the first are flagged as repeats and all but
    the last have zero duration. The order is computed on deduplicated events, which are replicated afterwards.
    """

    def replicate_errors(split: SkewSplit) -> DataFrame:
        errors = split.join(
            _sequence_error_events(status_changes, statuses, split), members
        )
        errors = with_plan(errors, cards, "loyalty_plan_company")
        copy_count = F.col("deliveries") * F.greatest(F.size("brands"), F.lit(1))
        return repeat_rows(
            errors.withColumn("copies", copy_count), "copies", "copy", split.is_hot
        )

    errors = union_all(
        map(replicate_errors, detect_skew_splits("user_id", status_changes))
    )
    is_last_copy = F.col("copy") == F.col("copies")
    start = F.col("event_date_time")
    end = F.when(is_last_copy, F.col("next_event_date_time")).otherwise(start)
    return with_status(errors, statuses, "status_group", "status_rollup").select(
        F.col("to_status_id").alias("status_id"),
        "status_description",
        "status_group",
        "status_rollup",
        "user_id",
        F.get("brands", F.expr("int((copy - 1) div deliveries)")).alias("brand"),
        "loyalty_card_id",
        "loyalty_plan_name",
        "loyalty_plan_company",
        ((F.col("copy") > 1) | F.col("follows_same_status")).alias("repeated_status"),
        (is_last_copy & F.col("next_status_type").eqNullSafe("Success")).alias(
            "to_resolved"
        ),
        "is_resolved",
        end.isNull().alias("is_final_state"),
        start.alias("status_start_time"),
        end.alias("status_end_time"),
        *(
            count_boundaries_crossed(start, end, unit).alias(f"timediff_{name}")
            for name, unit in _DURATION_UNITS.items()
        ),
    )


def _sequence_error_events(
    status_changes: DataFrame, statuses: DataFrame, split: SkewSplit
) -> DataFrame:
    """Return a skew split's deduplicated errors with ``deliveries`` count, lag/lead context and resolution flag."""
    keys = ["user_id", "loyalty_plan_name"]
    is_error = F.col("status_type") == "Error"
    status_events = with_status(status_changes, statuses, "status_type").select(
        *keys,
        *(
            "event_date_time",
            "event_id",
            "loyalty_card_id",
            "to_status_id",
            "status_type",
        ),
        F.when(is_error, F.col("to_status")).alias("status_description"),
    )
    sequenced_events = with_lag_lead(
        deduplicate_with_counts(split.gather(status_events), "deliveries"),
        order_by_time(keys, "event_date_time", "event_id", hot=split.is_hot),
        previous=["to_status_id"],
        following=["event_date_time", "status_type"],
    )
    sort_key = F.struct("event_date_time", "event_id")
    outcomes = split.with_aggregates(
        sequenced_events.filter(F.col("status_type").isin("Error", "Success")),
        keys,
        {"last_success": F.max(F.when(~is_error, sort_key))},
    )
    return outcomes.filter(is_error).select(
        *keys,
        *(
            "event_date_time",
            "loyalty_card_id",
            "to_status_id",
            "status_description",
            "deliveries",
        ),
        *("next_event_date_time", "next_status_type"),
        F.col("previous_to_status_id")
        .eqNullSafe(F.col("to_status_id"))
        .alias("follows_same_status"),
        F.coalesce(F.col("last_success") > sort_key, F.lit(False)).alias("is_resolved"),
    )


CARD_ERRORS = Mart(
    "card_errors",
    trace_errors,
    (staging.STATUS_CHANGES, staging.STATUSES, MEMBERS, staging.CARDS),
    schema="dashboards_anon",
    table="errors",
)


def card_errors(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish every card error with its repeat flag, resolution flags and duration."""
    return publish(CARD_ERRORS, spark, source_dir, settings, warehouse)
