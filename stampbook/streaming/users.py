"""Streaming user tables: registrations, dormancy alerts and app sessions. Options are passed to ``StreamRun``."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.time import to_ticks
from stampbook.models.staging import distinct_users, of_users, typed_events
from stampbook.models.timeline import get_app_visits
from stampbook.models.users import count_registrations
from stampbook.operators.rows import union_all
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.layout import Layout, epoch_day_sql
from stampbook.sinks.tables import CHANGE_COLUMN, DELETE, INSERT, UPDATE
from stampbook.sources import tables
from stampbook.streaming.runner import StreamRun

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEYS = ["user_id", "session_start", "session_end"]
# Sessions are partitioned by start date, except those longer than this, which share a partition that is always read.
_LONG_SESSION = "INTERVAL 12 HOURS"
_SESSION_START_LAYOUT = Layout(
    f"if(session_end > session_start + {_LONG_SESSION}, NULL, {epoch_day_sql('session_start')})",
    32,
)


def stream_daily_registrations(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Maintain daily registration and deregistration counts per brand, ignoring redelivered events."""
    run = StreamRun(
        spark,
        source_dir,
        "daily_registrations",
        layout=Layout.by_day("date", 366),
        **options,
    )
    events = typed_events(run.read(tables.USER_EVENTS)).select(
        "event_id", "event_date_time", "event_type", "brand"
    )
    merge_keys = ["date", "brand"]

    def compute_updated_counts(new_events: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(col_name).alias(col_name)
            for col_name in ("daily_registrations", "daily_deregistrations")
        )
        return (
            run.with_stored(count_registrations(new_events), merge_keys)
            .groupBy(*merge_keys)
            .agg(*sum_exprs)
        )

    return run.merge(
        events, run.event_log(["event_id"]), merge_keys, compute_updated_counts
    )


def stream_dormancy_alerts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, **options
) -> DataFrame:
    """Maintain one alert per inactivity period, closed when the user returns, and return the alerts due by today.

    The state is each user's set of active days, so its size is bounded by the number of days rather than events.
    Alerts are written ahead of their ``dormant_date``, so they become due without any further event. A user's
    alerts are replaced whenever a new event arrives for that user.
    """
    run = StreamRun(spark, source_dir, "dormancy_alerts", **options)
    activity = union_all(
        df.select("user_id", F.to_date("event_date_time").alias("day"))
        for df in (
            get_app_visits(run.read(tables.USER_EVENTS)),
            run.read(tables.TRANSACTIONS),
        )
    )
    active_days = (
        activity.dropna().groupBy("user_id").agg(F.collect_set("day").alias("days"))
    )
    alerts = run.upsert(
        active_days,
        key=["user_id"],
        shape=partial(_find_inactivity_periods, days=settings.inactivity_days),
    )
    return _filter_due_alerts(alerts, settings.today)


def _find_inactivity_periods(active_days: DataFrame, days: int) -> DataFrame:
    activity_gaps = F.expr(
        "transform(days, (day, n) -> named_struct('last_active_date', day, 'returned_date', get(days, n + 1)))"
    )
    return (
        active_days.withColumn("days", F.sort_array("days"))
        .select("user_id", F.inline(activity_gaps))
        .withColumn("dormant_date", F.date_add("last_active_date", days))
        .select("user_id", "last_active_date", "dormant_date", "returned_date")
        .filter(
            F.col("returned_date").isNull()
            | (F.col("returned_date") > F.col("dormant_date"))
        )
    )


def _filter_due_alerts(alerts: DataFrame, today: date) -> DataFrame:
    returned_date = F.when(F.col("returned_date") <= today, F.col("returned_date"))
    return alerts.filter(F.col("dormant_date") <= today).withColumn(
        "returned_date", returned_date
    )


def stream_user_sessions(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Sessionize each user's account and card events, ending a session after more than 30 minutes of inactivity.

    Spark's session windows need a watermark to emit output, which would drop a late event that bridges two
    old sessions. Instead, each micro-batch is merged into the stored sessions of the users it contains, reading only
    the dates around its events and writing only the sessions that change.
    """
    run = StreamRun(
        spark, source_dir, "user_sessions", layout=_SESSION_START_LAYOUT, **options
    )
    streams = {
        "account": typed_events(run.read(tables.USER_EVENTS)),
        "add": run.read(tables.CARD_ADDS),
        "removal": run.read(tables.CARD_REMOVALS),
    }
    events = (
        union_all(
            df.withColumn("source", F.lit(source)) for source, df in streams.items()
        )
        .select("source", "event_id", "user_id", "event_date_time", "event_type")
        .dropna(subset="user_id")
    )

    def compute_session_changes(new_events: DataFrame) -> DataFrame:
        partial_sessions = _build_partial_sessions(new_events).withColumn(
            "is_stored", F.lit(False)
        )
        if run.table.exists():
            stored_sessions = of_users(
                run.table.read_near(_get_session_start_bounds(new_events)),
                distinct_users(new_events),
            )
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("is_stored", F.lit(True))
            )
        return _merge_partial_sessions(partial_sessions)

    return run.merge(
        events,
        run.event_log(["source", "event_id"]),
        _SESSION_KEYS,
        compute_session_changes,
    )


def _get_session_start_bounds(events: DataFrame) -> DataFrame:
    """Return the earliest and latest start of a short session each event could extend, plus null for long sessions."""
    event_time = F.col("event_date_time")
    gap = F.lit(SESSION_GAP)
    start_bounds = F.array(
        event_time - gap - F.expr(_LONG_SESSION), event_time + gap, F.lit(None)
    )
    return events.select(F.explode(start_bounds).alias("session_start")).withColumn(
        "session_end", F.col("session_start")
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into ``SESSION_GAP``-wide time buckets, whose events always share a session."""
    source = F.col("source")
    event_type = F.col("event_type")
    partial_sessions = events.groupBy(
        "user_id", to_ticks("event_date_time", SESSION_GAP).alias("slot")
    ).agg(
        F.min("event_date_time").alias("session_start"),
        F.max("event_date_time").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if((source == "account") & (event_type == "REFRESH")).alias(
            "refreshes"
        ),
        F.count_if((source == "add") & (event_type == "FAILED")).alias("failed_adds"),
        F.count_if((source == "add") & (event_type == "SUCCESS")).alias(
            "successful_adds"
        ),
    )
    return partial_sessions.drop("slot")


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or fall within the gap. Even a busy user has at most two per time bucket.

    Return an upsert for each session with new events and a delete for each stored session whose bounds changed.
    """
    start = F.col("session_start")
    is_stored = F.col("is_stored")
    user_window = Window.partitionBy("user_id").orderBy(start)
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        start > max_previous_end + F.lit(SESSION_GAP), F.lit(True)
    )
    with_start_df = partial_sessions.withColumn(
        "opening", F.when(is_new_session, start)
    ).withColumn("opening", F.max("opening").over(user_window))
    sessions = with_start_df.groupBy(
        "user_id", F.col("opening").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("events", "refreshes", "failed_adds", "successful_adds")
        ),
        F.when(~F.bool_or(is_stored), INSERT)
        .when(~F.bool_and(is_stored), UPDATE)
        .alias(CHANGE_COLUMN),
    )
    with_bounds_df = with_start_df.withColumn(
        "closing", F.max("session_end").over(Window.partitionBy("user_id", "opening"))
    )
    bounds_changed = (start > F.col("opening")) | (
        F.col("session_end") < F.col("closing")
    )
    stale_keys = with_bounds_df.filter(is_stored & bounds_changed).select(
        *_SESSION_KEYS
    )
    return union_all(
        [
            sessions.dropna(subset=CHANGE_COLUMN),
            stale_keys.withColumn(CHANGE_COLUMN, F.lit(DELETE)),
        ]
    )
