"""Detailed API latency reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.text import normalise_endpoint
from stampbook.functions.time import HOUR, truncate_to_hour, to_ticks
from stampbook.operators.quantiles import percentile, compute_exact_quantiles
from stampbook.settings import DEFAULTS, Settings
from stampbook.sources import tables


def latency_percentiles(api_calls: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and p99 latency of deduplicated calls per day, channel, method and endpoint."""
    group_cols = ["date", "channel", "method", "endpoint"]
    calls = (
        api_calls.withColumns(
            {"date": F.to_date("date_time"), "endpoint": normalise_endpoint("path")}
        )
        .select("api_id", *group_cols, "response_time")
        .distinct()
    )
    quantiles = {f"p{percent}": percentile(percent) for percent in (50, 95, 99)}
    return compute_exact_quantiles(
        calls, group_cols, "response_time", quantiles
    ).withColumnRenamed("size", "calls")


def find_slow_periods(api_calls: DataFrame, slow_call_ms: int) -> DataFrame:
    """Find runs of consecutive clock hours in which more than half of a channel's calls were slow."""
    slow_hours = (
        api_calls.select(
            "api_id",
            "channel",
            truncate_to_hour("date_time").alias("hour"),
            "response_time",
        )
        .dropna()
        .distinct()
        .groupBy("channel", "hour")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("response_time") > slow_call_ms).alias("slow_calls"),
            F.max("response_time").alias("max_response_time"),
        )
        .filter(F.col("slow_calls") * 2 > F.col("calls"))
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive slow hours.
    island_id = to_ticks("hour", HOUR) - F.row_number().over(
        Window.partitionBy("channel").orderBy("hour")
    )
    return (
        slow_hours.withColumn("spell", island_id)
        .groupBy("channel", "spell")
        .agg(
            F.min("hour").alias("spell_start"),
            (F.max("hour") + F.lit(HOUR)).alias("spell_end"),
            F.count("*").cast("int").alias("hours"),
            F.sum("calls").alias("calls"),
            F.sum("slow_calls").alias("slow_calls"),
            F.max("max_response_time").alias("max_response_time"),
        )
        .drop("spell")
    )


def api_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report exact daily latency percentiles per channel and API endpoint."""
    return latency_percentiles(tables.API_CALLS.read(spark, source_dir))


def api_slow_spells(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report periods of consecutive hours in which most of a channel's API calls were slow."""
    return find_slow_periods(
        tables.API_CALLS.read(spark, source_dir), settings.slow_call_ms
    )
