"""Streaming API traffic metrics. Options are passed to ``StreamRun``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import MINUTE
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.layout import Layout
from stampbook.sources import tables
from stampbook.streaming.runner import StreamRun

_KEY_COLUMNS = ["window_start", "channel"]
_WINDOW_MINUTES, _SLIDE_MINUTES = 60, 15


def stream_api_latency_windows(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS, **options
) -> DataFrame:
    """Maintain call counts and latency per channel over one-hour windows that slide every 15 minutes."""
    run = StreamRun(
        spark,
        source_dir,
        "api_latency_windows",
        layout=Layout.by_day("window_start"),
        **options,
    )
    calls_df = run.read(tables.API_CALLS).select(
        "api_id", "date_time", "channel", "response_time"
    )

    def compute_window_updates(new_calls_df: DataFrame) -> DataFrame:
        partial_aggs_df = run.with_stored(
            _aggregate_windows(new_calls_df, settings.slow_call_ms), _KEY_COLUMNS
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("calls", "slow_calls", "timed_calls", "total_response_time")
        )
        return partial_aggs_df.groupBy(*_KEY_COLUMNS).agg(
            *sums, F.max("max_response_time").alias("max_response_time")
        )

    windows_df = run.merge(
        calls_df,
        run.event_log(["api_id"], "date_time"),
        _KEY_COLUMNS,
        compute_window_updates,
    )
    mean = F.try_divide("total_response_time", "timed_calls")
    return windows_df.select(
        *_KEY_COLUMNS,
        "calls",
        "slow_calls",
        mean.alias("mean_response_time"),
        "max_response_time",
    )


def _aggregate_windows(calls_df: DataFrame, slow_call_ms: int) -> DataFrame:
    """Pre-aggregate calls into 15-minute buckets and emit each bucket once per sliding window that contains it.

    Returns sums and counts because, unlike means, they can be added across buckets.
    """
    starts = [
        F.col("window.start") - F.lit(minutes * MINUTE)
        for minutes in range(0, _WINDOW_MINUTES, _SLIDE_MINUTES)
    ]
    return (
        calls_df.groupBy(F.window("date_time", f"{_SLIDE_MINUTES} minutes"), "channel")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("response_time") > slow_call_ms).alias("slow_calls"),
            F.count("response_time").alias("timed_calls"),
            F.sum("response_time").alias("total_response_time"),
            F.max("response_time").alias("max_response_time"),
        )
        .withColumn("window_start", F.explode(F.array(*starts)))
        .drop("window")
    )
