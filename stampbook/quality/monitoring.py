"""Source load monitoring and the history of check results."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from stampbook.functions.time import (
    DAY,
    MICROSECOND,
    SECOND,
    truncate_to_month,
    to_ticks,
)
from stampbook.operators.rows import union_all
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables


def record_findings(
    check_name: str, findings: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    """Append a run's findings to the table ``monitoring.<check_name>`` and return them as stored."""
    table = (warehouse or Warehouse.scratch(findings.sparkSession)).table(
        "monitoring", check_name
    )
    run_id = uuid4().hex
    table.append(
        findings.withColumns(
            {"run_id": F.lit(run_id), "recorded_at": F.current_timestamp()}
        )
    )
    return table.read().filter(F.col("run_id") == run_id).select(*findings.columns)


def summarise_loads(events: DataFrame) -> DataFrame:
    """Summarise volume, duplicates and lag per ``source`` and load date. A row is late if its lag exceeds one day."""
    lag = to_ticks("inserted_date_time") - to_ticks("event_date_time")
    return events.groupBy(
        "source", F.to_date("inserted_date_time").alias("load_date")
    ).agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if(lag > DAY // MICROSECOND).alias("late_rows"),
        F.floor(F.max(lag).cast("decimal(19,0)") / (SECOND // MICROSECOND))
        .cast("long")
        .alias("max_lag_seconds"),
        F.min("event_date_time").alias("oldest_event"),
        F.max("event_date_time").alias("newest_event"),
    )


def flag_unusual_days(
    events: DataFrame, today: date, baseline_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Flag daily volume anomalies per ``source`` against a trailing baseline, including days with no events."""
    date_window = Window.partitionBy("source").orderBy("date")
    active_days = (
        events.groupBy("source", F.to_date("event_date_time").alias("date"))
        .count()
        .filter(F.col("date") <= today)
        .withColumn(
            "quiet_through",
            F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), F.lit(today)),
        )
    )
    days = active_days.select(
        "source",
        "count",
        F.posexplode(F.sequence("date", "quiet_through")).alias("n", "date"),
    )
    days = days.withColumn(
        "row_count", F.when(F.col("n") == 0, F.col("count")).otherwise(0)
    )

    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    # |x - mean| > z_threshold * stddev, squared and rearranged without division so it is exact at the threshold.
    n = baseline_days
    x = F.col("row_count").cast("decimal(14,0)")
    sum_x = F.sum(x).over(baseline_window)
    sum_squares = F.sum(x * x).over(baseline_window)
    is_outlier = (n * x - sum_x) * (n * x - sum_x) * (n - 1) > z_threshold**2 * n * (
        n * sum_squares - sum_x * sum_x
    )
    return days.select(
        "source",
        "date",
        "row_count",
        F.when(has_baseline, F.avg("row_count").over(baseline_window)).alias(
            "baseline_mean"
        ),
        F.when(has_baseline, F.stddev_samp("row_count").over(baseline_window)).alias(
            "baseline_stddev"
        ),
        (has_baseline & is_outlier).alias("is_anomaly"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and maximum string length of every column per load month.

    Each column is scanned and aggregated separately, so a task holds the distinct values of only one column.
    This suits columnar files; materialise ``df`` first if it is expensive to compute.
    """
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    # If every union branch were partitioned by load_month, one task would run all their final aggregations.
    month = F.unix_date(truncate_to_month("inserted_date_time"))
    value_counts = df.groupBy(
        month.alias("month"), F.col(field.name).alias("value")
    ).count()
    length = (
        F.length("value") if field.dataType == StringType() else F.lit(None).cast("int")
    )
    totals = value_counts.groupBy("month").agg(
        F.date_from_unix_date("month").alias("load_month"),
        F.lit(field.name).alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(length).alias("max_length"),
    )
    return totals.drop("month")


def _read_all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["event_id", "event_date_time", "inserted_date_time"]
    return union_all(
        source.read(spark, source_dir).select(
            F.lit(source.name).alias("source"), *columns
        )
        for source in tables.EVENT_SOURCES
    )


def load_freshness(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record daily load metrics for each event source: volume, duplicates, freshness and late-arriving rows."""
    return record_findings(
        "load_freshness",
        summarise_loads(_read_all_events(spark, source_dir)),
        warehouse,
    )


def volume_anomalies(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record each source's daily event volume, flagging anomalies against the previous two weeks."""
    return record_findings(
        "volume_anomalies",
        flag_unusual_days(_read_all_events(spark, source_dir), settings.today),
        warehouse,
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every transaction column per load month to detect data drift."""
    return profile_columns(tables.TRANSACTIONS.read(spark, source_dir))
