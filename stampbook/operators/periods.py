"""Per-key event totals over periods relative to anchor timestamps, computed without a range join."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.ordered import order_by_time, with_running_aggregates
from stampbook.operators.rows import union_all
from stampbook.operators.skew import SkewSplit

Period = tuple[timedelta | None, timedelta]
"""Start (inclusive) and end (exclusive) offsets from an anchor timestamp. A start of None is unbounded."""


def with_period_sums(
    anchors: DataFrame,
    time_col: str,
    events: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    periods: Mapping[str, Period],
    lanes: Sequence[SkewSplit],
) -> DataFrame:
    """Add ``<sum>_<period>`` to each distinct anchor, summing its key's events in each period relative to ``time_col``.

    Period boundaries are unioned with the events in ``event_date_time`` order, and a period's total is the
    difference between the running totals at its end and start. The cost is linear however many periods overlap.
    ``lanes`` must be the skew splits for one of the ``keys``.
    """
    offsets = sorted(
        {
            offset
            for period in periods.values()
            for offset in period
            if offset is not None
        }
    )
    boundaries = F.posexplode(
        F.array(*(F.col(time_col) + F.lit(offset) for offset in offsets))
    )
    probes = anchors.select(
        "*", boundaries.alias("_end", "_at"), F.lit(False).alias("_is_event")
    )
    event_values = events.select(
        *keys,
        F.col("event_date_time").alias("_at"),
        F.lit(True).alias("_is_event"),
        *(value.alias(f"_of_{name}") for name, value in sums.items()),
    )

    def get_running_total(name: str, offset: timedelta | None) -> Column:
        return (
            F.lit(0)
            if offset is None
            else F.max(F.when(F.col("_end") == offsets.index(offset), F.col(name)))
        )

    period_totals = [
        (
            get_running_total(name, end_offset) - get_running_total(name, start_offset)
        ).alias(f"{name}_{period}")
        for name in sums
        for period, (start_offset, end_offset) in periods.items()
    ]

    def aggregate_split(split: SkewSplit) -> DataFrame:
        running_totals = with_running_aggregates(
            split.gather(union_all([probes, event_values])),
            order_by_time(keys, "_at", "_is_event", hot=split.is_hot),
            sums={name: F.coalesce(f"_of_{name}", F.lit(0)) for name in sums},
        )
        return (
            running_totals.filter(~F.col("_is_event"))
            .groupBy(*anchors.columns)
            .agg(*period_totals)
        )

    return union_all(map(aggregate_split, lanes))
