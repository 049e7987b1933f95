"""Status history (SCD Type 2) per user and card, with one version per run of consecutive events of the same status.

A late event can split a stored run. Splitting requires the run's individual events, so they are kept in a separate
log. A batch recomputes only the affected cards, each from its earliest new event onwards. It reads only the affected
users' hash buckets from both tables, and reads each log bucket only from that bucket's earliest new event onwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.incremental.loads import EventLog
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import (
    order_by_time,
    with_lag_lead,
    with_running_aggregates,
)
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.sinks.layout import Layout
from stampbook.sinks.tables import CHANGE_COLUMN, INSERT, UPDATE, Table
from stampbook.sinks.warehouse import Warehouse
from stampbook.sinks.work import materialize, temporary_intermediates

_USER_CARD_KEYS = ["user_id", "loyalty_card_id"]
_EVENT_TIME_COLUMN = "event_date_time"


def merge_status_history(warehouse: Warehouse, batch: DataFrame) -> Table:
    """Merge a batch of status changes into ``incremental.card_status_history`` and return that table.

    Adding events never reduces the number of runs, so no stored version has to be deleted.
    """
    log_table = warehouse.table(
        "incremental",
        "card_status_log",
        Layout.by_period_and_key(_EVENT_TIME_COLUMN, "user_id"),
    )
    history = warehouse.table(
        "incremental", "card_status_history", Layout.by_key("user_id")
    )
    log = EventLog(log_table, ["event_id"])
    entry = log.add(
        batch.select(
            "event_id",
            *_USER_CARD_KEYS,
            _EVENT_TIME_COLUMN,
            F.col("to_status_id").alias("status_id"),
        ).dropna()
    )
    with temporary_intermediates(warehouse.spark):
        runs = (
            _recompute_runs(log, history)
            if history.exists()
            else _build_initial_runs(log_table.read())
        )
        history.upsert(runs, [*_USER_CARD_KEYS, "version"], entry=entry)
    return history


def _build_initial_runs(logged_events: DataFrame) -> DataFrame:
    events = logged_events.withColumns(
        {"events": F.lit(1), "versions_kept": F.lit(0), "versions_stored": F.lit(0)}
    )
    return union_all(
        _runs(split.gather(events), split)
        for split in detect_skew_splits("user_id", events)
    )


def _recompute_runs(log: EventLog, history: Table) -> DataFrame:
    """Recompute runs for each card with unprocessed events, starting from the run that contains the earliest one."""
    last_processed_entry = history.note("entry")
    new_events = log.after(last_processed_entry)
    logged_events = log.table.read_near(new_events, onwards=True)
    events = logged_events.withColumns(
        {
            "valid_to": F.col(_EVENT_TIME_COLUMN),
            "is_stored": F.col("entry") <= last_processed_entry,
        }
    )
    events_and_runs = union_all(
        [
            events,
            history.read_near(new_events).withColumnRenamed(
                "valid_from", _EVENT_TIME_COLUMN
            ),
        ]
    )
    # Materialize so Spark knows when few cards are affected and can join without shuffling all events and runs.
    affected_cards = materialize(
        new_events.groupBy(*_USER_CARD_KEYS).agg(
            F.min(_EVENT_TIME_COLUMN).alias("earliest")
        )
    )
    affected_rows = lookup_join(
        events_and_runs, affected_cards, _USER_CARD_KEYS, "inner"
    ).filter("valid_to IS NULL OR valid_to >= earliest")
    affected_rows = materialize(affected_rows)
    return union_all(
        _runs(_runs_to_events(split.gather(affected_rows), split), split)
        for split in detect_skew_splits("user_id", affected_rows)
    )


def _runs_to_events(affected_rows: DataFrame, split: SkewSplit) -> DataFrame:
    """Convert the stored run that starts before the logged events into one event, and drop the other stored runs.

    The synthetic event carries the count of the run's earlier events. Logged events are retained.
    """
    is_run = F.col("version").isNotNull()
    aggregates = {
        "earlier_events": F.sum(
            F.when(is_run, F.col("events")).when(F.col("is_stored"), -1)
        ),
        "versions_kept": F.min(F.col("version") - 1),
        "versions_stored": F.max("version"),
    }
    return (
        split.with_aggregates(affected_rows, _USER_CARD_KEYS, aggregates)
        .filter(~is_run | (F.col(_EVENT_TIME_COLUMN) < F.col("earliest")))
        .withColumn("events", F.when(is_run, F.col("earlier_events")).otherwise(1))
        .fillna(0, ["versions_kept", "versions_stored"])
    )


def _runs(events: DataFrame, split: SkewSplit) -> DataFrame:
    """Group each card's consecutive same-status events into runs, numbered from ``versions_kept + 1``."""
    ordering = order_by_time(
        _USER_CARD_KEYS, _EVENT_TIME_COLUMN, "event_id", hot=split.is_hot
    )
    status = F.col("status_id")
    starts_run = ~status.eqNullSafe(F.col("previous_status_id"))
    with_neighbours = with_lag_lead(
        events,
        ordering,
        previous=["status_id"],
        following=["status_id", _EVENT_TIME_COLUMN],
    )
    numbered = with_running_aggregates(
        with_neighbours, ordering, sums={"run": starts_run.cast("int")}
    )
    valid_to = F.max(
        F.when(status != F.col("next_status_id"), F.col(f"next_{_EVENT_TIME_COLUMN}"))
    )
    return (
        numbered.withColumn(
            "version", (F.col("versions_kept") + F.col("run")).cast("int")
        )
        .groupBy(*_USER_CARD_KEYS, "version", "status_id")
        .agg(
            F.min(_EVENT_TIME_COLUMN).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.sum("events").alias("events"),
            F.when(F.col("version") > F.max("versions_stored"), INSERT)
            .otherwise(UPDATE)
            .alias(CHANGE_COLUMN),
        )
    )
