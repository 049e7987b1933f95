"""Daily snapshots from date intervals.

An interval runs from ``from_date`` (inclusive) to ``until_date`` (exclusive); a null ``until_date`` is open-ended.

Joining intervals to the calendar would produce a row per interval and day. Instead, each interval becomes a
positive delta at its start and a negative delta at its end. Deltas are summed per group and day, and only their
running totals are exploded to days. Every window here sees at most one row per key and day, regardless of skew.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_end_of_day_intervals(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Convert events to intervals that last until the key's next event, keeping the ``carry`` columns.

    ``order`` must start with the timestamp. Only each day's last event is kept, as earlier ones give empty intervals.
    """
    latest_per_day = events.groupBy(*keys, F.to_date(order[0]).alias("from_date")).agg(
        F.max(F.struct(*dict.fromkeys([*order, *carry]))).alias("last")
    )
    return latest_per_day.select(
        *keys,
        *(f"last.{column}" for column in carry),
        "from_date",
        F.lead("from_date")
        .over(Window.partitionBy(*keys).orderBy("from_date"))
        .alias("until_date"),
    )


def sum_overlapping_intervals(
    intervals: DataFrame, group_cols: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Split each group's overlapping intervals into disjoint ones, summing the weights where they overlap.

    A weight is an integer or boolean column; null counts as 0. Gaps between intervals are preserved.
    If ``group_cols`` includes a member ID, the result counts that member at most once per day.
    """
    weights = {"_spans": F.lit(1), **weights}
    deltas = intervals.filter(
        F.col("until_date").isNull() | (F.col("from_date") < F.col("until_date"))
    ).select(
        *group_cols,
        *(
            F.coalesce(weight.cast("long"), F.lit(0)).alias(name)
            for name, weight in weights.items()
        ),
        F.stack(F.lit(2), "from_date", F.lit(1), "until_date", F.lit(-1)).alias(
            "from_date", "_sign"
        ),
    )
    daily_deltas = (
        deltas.filter(F.col("from_date").isNotNull())
        .groupBy(*group_cols, "from_date")
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in weights))
    )
    date_window = Window.partitionBy(*group_cols).orderBy("from_date")
    running_totals = daily_deltas.select(
        *group_cols,
        "from_date",
        F.lead("from_date").over(date_window).alias("until_date"),
        *(F.sum(name).over(date_window).alias(name) for name in weights),
    )
    return running_totals.filter(F.col("_spans") > 0).drop("_spans")


def compute_daily_totals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    weights: Mapping[str, Column],
    calendar: DataFrame,
    today: date,
) -> DataFrame:
    """Sum interval weights per group and calendar ``date`` through ``today``, omitting dates no interval covers."""
    interval_totals = sum_overlapping_intervals(
        intervals.filter(F.col("from_date") <= today), group_cols, weights
    )
    dates = F.sequence("from_date", F.least(F.date_sub("until_date", 1), F.lit(today)))
    daily_totals = interval_totals.filter(F.col("from_date") <= today).select(
        F.explode(dates).alias("date"), *group_cols, *weights
    )
    return filter_to_report_dates(daily_totals, calendar, today)


def filter_to_report_dates(
    df: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Keep the rows whose ``date`` is in the calendar and on or before ``today``."""
    return df.join(
        calendar.select("date").filter(F.col("date") <= today), "date", "semi"
    )


def outer_join_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], label: str
) -> DataFrame:
    """Full outer join two sets of counts on ``on``, filling missing counts with zero. Null keys never match.

    ``label`` is a column present on both sides but not part of the join key. The left value takes precedence.
    """
    count_cols = [
        column for column in left.columns + right.columns if column not in (*on, label)
    ]
    return left.join(right.withColumnRenamed(label, "_label"), list(on), "full").select(
        *on,
        F.coalesce(label, "_label").alias(label),
        *(F.coalesce(column, F.lit(0)).alias(column) for column in count_cols),
    )
