"""Streaming jobs for current card status and add-card request outcomes. Options are passed to ``StreamRun``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.time import HOUR, to_ticks
from stampbook.models.errors import with_status
from stampbook.operators.joins import lookup_join
from stampbook.sources import tables
from stampbook.streaming.runner import StreamRun

REQUEST_TIMEOUT = HOUR

_CARDHOLDER_KEYS = ["user_id", "loyalty_card_id"]


def stream_card_current_status(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Maintain the latest status per user and card. The max aggregation makes it independent of arrival order."""
    run = StreamRun(spark, source_dir, "card_current_status", **options)
    changes_df = run.read(tables.STATUS_CHANGES).dropna(subset=_CARDHOLDER_KEYS)
    latest_columns = [
        "last.event_id",
        "last.status_id",
        "last.status_type",
        "last.status_time",
    ]
    current_status_df = (
        with_status(changes_df, tables.STATUSES.read(spark, source_dir), "status_type")
        .withColumnsRenamed(
            {"event_date_time": "status_time", "to_status_id": "status_id"}
        )
        .groupBy(*_CARDHOLDER_KEYS)
        .agg(
            F.max(
                F.struct("status_time", "event_id", "status_id", "status_type")
            ).alias("last"),
            F.max(
                F.when(F.col("status_type") == "Success", F.col("status_time"))
            ).alias("last_success_time"),
        )
        .select(*_CARDHOLDER_KEYS, *latest_columns, "last_success_time")
    )
    return run.upsert(current_status_df, key=_CARDHOLDER_KEYS)


def stream_request_outcomes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Match each add-card request to its first outcome within an hour, or report a timeout.

    Events are bucketed by user, card and hourly slot. Outcomes are also copied to the previous slot, so a request
    shares a slot with all its candidate outcomes. Each micro-batch recomputes only the affected slots, which lets a
    late-arriving outcome replace a timeout or an outcome with a later event time.
    """
    run = StreamRun(spark, source_dir, "request_outcomes", **options)
    event_log = run.event_log(["event_id"])
    is_outcome = F.expr(
        "event_type IN ('FAILED', 'SUCCESS') AND user_id IS NOT NULL AND loyalty_card_id IS NOT NULL"
    )
    events_df = (
        run.read(tables.CARD_ADDS)
        .filter((F.col("event_type") == "REQUEST") | is_outcome)
        .select(*_CARDHOLDER_KEYS, "event_id", "event_date_time", "event_type")
    )

    def compute_outcome_updates(new_events_df: DataFrame) -> DataFrame:
        bucketed_df = _explode_time_slots(new_events_df)
        if run.table.exists():
            affected_slots_df = bucketed_df.select(*_CARDHOLDER_KEYS, "slot").distinct()
            lookup_times = F.array(
                *(
                    F.col("event_date_time") + F.lit(offset * REQUEST_TIMEOUT)
                    for offset in (-1, 0, 1)
                )
            )
            candidates_df = event_log.table.read_near(
                new_events_df.select(F.explode(lookup_times).alias("event_date_time"))
            )
            bucketed_df = lookup_join(
                _explode_time_slots(candidates_df),
                affected_slots_df,
                affected_slots_df.columns,
                "semi",
            )
        return _match_request_outcomes(bucketed_df)

    return run.merge(
        events_df, event_log, ["request_event_id"], compute_outcome_updates
    )


def _explode_time_slots(events_df: DataFrame) -> DataFrame:
    event_slot = to_ticks("event_date_time", REQUEST_TIMEOUT)
    slots = F.when(F.col("event_type") == "REQUEST", F.array(event_slot)).otherwise(
        F.array(event_slot - 1, event_slot)
    )
    return events_df.withColumn("slot", F.explode(slots))


def _match_request_outcomes(events_df: DataFrame) -> DataFrame:
    event_time = F.col("event_date_time")
    is_outcome = F.col("event_type") != "REQUEST"
    slot_window = Window.partitionBy(*_CARDHOLDER_KEYS, "slot").orderBy(
        event_time, is_outcome, "event_id"
    )
    is_within_timeout = F.col("answer.event_date_time") <= event_time + F.lit(
        REQUEST_TIMEOUT
    )
    return (
        events_df.withColumn(
            "outcome",
            F.when(is_outcome, F.struct(event_time, "event_id", "event_type")),
        )
        .withColumn("answer", F.expr("lead(outcome) IGNORE NULLS").over(slot_window))
        .withColumn("answer", F.when(is_within_timeout, F.col("answer")))
        .filter(~is_outcome)
        .select(
            F.col("event_id").alias("request_event_id"),
            *_CARDHOLDER_KEYS,
            event_time.alias("request_time"),
            F.coalesce("answer.event_type", F.lit("TIMEOUT")).alias("outcome"),
            F.col("answer.event_id").alias("outcome_event_id"),
            (to_ticks("answer.event_date_time") - to_ticks(event_time)).alias(
                "wait_microseconds"
            ),
        )
    )
