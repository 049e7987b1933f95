"""Point-in-interval range joins on timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.skew import SkewSplit


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    split: SkewSplit,
    time_col: str,
    start: str,
    end: str | None,
    how: str = "inner",
) -> DataFrame:
    """Join each point in a skew split to every interval with the same key that contains its ``time_col``.

    Bounds are inclusive. Without an ``end`` column, intervals are open-ended. Null keys, times and bounds never match.

    For hot keys, each interval is exploded to the days in its range on which its key has points, and the join runs
    on key and day. This partitions a hot key by day and compares each point only with that day's intervals.
    """
    key = split.key
    join_condition = (F.col(key) == F.col("_span_key")) & (
        F.col(time_col) >= F.col(start)
    )
    day_in_range = F.col("_span_day") >= F.to_date(start)
    if end:
        join_condition &= F.col(time_col) <= F.col(end)
        day_in_range &= F.col("_span_day") <= F.to_date(end)
    if split.is_hot:
        days_by_key = (
            points.dropna(subset=key)
            .groupBy(key)
            .agg(F.collect_set(F.to_date(time_col)).alias("_days"))
        )
        intervals = (
            split.join(intervals, days_by_key, "inner")
            .withColumn("_span_day", F.explode("_days"))
            .filter(day_in_range)
        )
        join_condition &= F.to_date(time_col) == F.col("_span_day")
    return points.join(
        intervals.withColumnRenamed(key, "_span_key"), join_condition, how
    ).drop("_days", "_span_day", "_span_key")
