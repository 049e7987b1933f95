"""Member lifecycle status history, derived from events and an inactivity threshold."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stampbook.operators.rows import repeat_rows

PURCHASE, VISIT = "TRANSACT", "REFRESH"
REGISTRATION = "REGISTRATION"
ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
DORMANT = "DORMANT"
REMOVED = "REMOVED"

_EVENT_TIME_COLUMN = "event_date_time"


def compute_status_changes(
    events: DataFrame,
    keys: Sequence[str],
    opened: str,
    closed: str,
    today: date,
    inactivity_days: int,
    hot: bool,
) -> DataFrame:
    """Return one row per member status change, with the durations of the current and previous status.

    ``events`` has the member's ``keys``, ``event_date_time``, ``event``, ``brand`` and ``copies``, the
    number of duplicate events that the row represents. The ``opened`` event registers the member and
    ``closed`` removes them. A purchase makes them active, as does a visit within ``inactivity_days`` after
    one; any other visit makes them inactive. After ``inactivity_days`` without a purchase, they become
    inactive if they visited in that period and dormant otherwise. Only statuses at each day's latest timestamp
    are kept, and statuses after a removal are ignored until a registration on a later day.

    All rows for a member are processed in one task, so reduce the events of ``hot`` members with
    ``select_status_events`` first.
    """
    statuses = _derive_statuses(events, keys, opened, closed, inactivity_days).filter(
        F.col("day") <= today
    )
    changes = _filter_status_transitions(_filter_end_of_day(statuses, keys), keys)
    return _with_durations(changes, keys, today, hot)


def select_status_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the events that determine a member's statuses each day, with their duplicate counts in ``copies``.

    Keeps the day's last event of each type, since earlier ones cannot set an end-of-day status, either directly or
    through an inactivity timeout. Also keeps the day's first purchase, which determines whether a visit follows one.
    """
    occurrence = F.struct(_EVENT_TIME_COLUMN, "copies")
    first_purchase = F.when(F.col("event") == PURCHASE, F.min(occurrence))
    return (
        events.groupBy(*keys, "event", _EVENT_TIME_COLUMN)
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys, "event", F.to_date(_EVENT_TIME_COLUMN))
        .agg(
            F.array_distinct(
                F.array_compact(F.array(first_purchase, F.max(occurrence)))
            ).alias("instants")
        )
        .select(*keys, "event", F.inline("instants"))
    )


def _derive_statuses(
    events: DataFrame, keys: Sequence[str], opened: str, closed: str, days: int
) -> DataFrame:
    """Derive each event's immediate status and any status that takes effect after the inactivity timeout."""
    event = F.col("event")
    event_date = F.to_date(_EVENT_TIME_COLUMN)
    event_window = Window.partitionBy(*keys).orderBy(
        _EVENT_TIME_COLUMN, "event", "brand"
    )

    def is_within_threshold(date_expr: str) -> Column:
        gap_days = F.abs(
            F.datediff(
                F.expr(f"{date_expr} IGNORE NULLS").over(event_window), event_date
            )
        )
        return F.coalesce(gap_days <= days, F.lit(False))

    flagged_events = events.withColumns(
        {
            "purchase_day": F.when(event == PURCHASE, event_date),
            "visit_day": F.when(event == VISIT, event_date),
        }
    ).withColumns(
        {
            "has_bought": is_within_threshold("lag(purchase_day)"),
            "will_buy": is_within_threshold("lead(purchase_day)"),
            "will_visit": is_within_threshold("lead(visit_day)"),
        }
    )
    immediate_status = (
        F.when(event == opened, REGISTRATION)
        .when(event == closed, REMOVED)
        .when((event == PURCHASE) | F.col("has_bought"), ACTIVE)
        .otherwise(INACTIVE)
    )
    will_time_out = (event != closed) & ~F.col("will_buy")
    # When a visit has duplicates, all but the last are followed by another visit.
    has_next_visit = F.col("will_visit") | ((event == VISIT) & (F.col("copies") > 1))
    timeout_at = F.col(_EVENT_TIME_COLUMN) + F.lit(timedelta(days=days))
    candidate_statuses = F.stack(
        F.lit(3),
        *(F.col(_EVENT_TIME_COLUMN), immediate_status),
        *(timeout_at, F.when(will_time_out & has_next_visit, INACTIVE)),
        *(timeout_at, F.when(will_time_out & ~F.col("will_visit"), DORMANT)),
    )
    return (
        flagged_events.select(
            *keys, "brand", "copies", candidate_statuses.alias("at", "status")
        )
        .filter(F.col("status").isNotNull())
        .withColumn("day", F.to_date("at"))
    )


def _filter_end_of_day(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_timestamp = F.max("at").over(Window.partitionBy(*keys, "day"))
    # All downstream windows reuse this sort order.
    sorted_statuses = statuses.sortWithinPartitions(
        *keys, "day", F.desc("status"), "brand"
    )
    return sorted_statuses.withColumn("day_end", latest_timestamp).filter(
        F.col("at") == F.col("day_end")
    )


def _status_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day", F.desc("status"), "brand")


def _filter_status_transitions(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate statuses and statuses after a removal. A registration resets the lifecycle."""
    status, day = F.col("status"), F.col("day")
    window = _status_window(keys)
    with_history = statuses.withColumns(
        {
            "previous_status": F.when(
                status != REGISTRATION, F.lag(status).over(window)
            ),
            "registered_on": F.max(F.when(status == REGISTRATION, day)).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "removed_on": F.max(F.when(status == REMOVED, day)).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    is_member = F.col("removed_on").isNull() | (
        F.col("registered_on") > F.col("removed_on")
    )
    return with_history.filter(~status.eqNullSafe(F.col("previous_status")) & is_member)


def _with_durations(
    changes: DataFrame, keys: Sequence[str], today: date, hot: bool
) -> DataFrame:
    window = _status_window(keys)
    intervals = changes.select(
        *keys,
        *("day", "brand", "status", "previous_status", "registered_on"),
        F.lag("day").over(window).alias("previous_day"),
        F.lead("day").over(window).alias("next_day"),
        F.when(F.col("status") == REGISTRATION, F.col("copies"))
        .otherwise(1)
        .alias("copies"),
    )
    # Each duplicate registration is a separate status change; all but the last end on the day they start.
    end_date = F.when(F.col("copy") < F.col("copies"), F.col("day")).otherwise(
        F.col("next_day")
    )
    days_in_previous_status = F.when(
        F.col("previous_status").isNotNull(), F.datediff("day", "previous_day")
    )
    return repeat_rows(intervals, "copies", "copy", hot).select(
        keys[0],
        F.col("day").alias("status_from_date"),
        end_date.alias("status_to_date"),
        *keys[1:],
        "brand",
        F.col("status").alias("current_status"),
        F.datediff(F.coalesce(end_date, F.lit(today)), "day").alias(
            "days_in_current_status"
        ),
        "previous_status",
        days_in_previous_status.alias("days_in_previous_status"),
        F.datediff("day", "registered_on").alias("days_since_registration"),
    )
