"""Skew-tolerant lag, lead and running aggregates per key.

A window partitioned by key alone sorts all rows of a hot key, such as a house account or null, in a single task.
Here each key's rows are split into consecutive slices, normally hourly. Slices are processed independently, and
only one or two rows per slice are shuffled together to propagate values. A task therefore holds one slice of a key,
or two rows per slice. The input is evaluated once and there are no joins, so calls can be chained freely.

Keys that are known to be small (see ``skew``) need no slicing and use a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stampbook.functions.time import HOUR, to_ticks


@dataclass(frozen=True)
class Ordering:
    """Window ordering: partition by ``keys`` (nulls grouped together) and sort ascending by the ``by`` columns.

    ``slice`` values must be non-null and non-decreasing in that order. If ``slice`` is None, keys are not split.
    """

    keys: Sequence[str]
    by: Sequence[str]
    slice: Column | None


def order_by_time(
    keys: Sequence[str], time_col: str, *tiebreakers: str, hot: bool = True
) -> Ordering:
    """Order each key's rows by a non-null timestamp, then ``tiebreakers``, using hourly slices if keys may be ``hot``."""
    return Ordering(
        keys, [time_col, *tiebreakers], to_ticks(time_col, HOUR) if hot else None
    )


def with_lag_lead(
    df: DataFrame,
    ordering: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` from the adjacent rows; null where there is none.

    The ordering must be unique within each key, so deduplicate rows first.
    """
    if ordering.slice is not None:
        return _lag_lead_across_slices(df, ordering, previous, following)
    window = Window.partitionBy(*ordering.keys).orderBy(*ordering.by)
    return df.select(
        "*",
        *(
            F.lag(column).over(window).alias(f"previous_{column}")
            for column in previous
        ),
        *(F.lead(column).over(window).alias(f"next_{column}") for column in following),
    )


def with_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` up to each row, and ``totals`` over all rows with the same key.

    Running aggregates include all rows that tie with the current row (a RANGE frame). Summed values must not be null.
    """
    maxima, totals = maxima or {}, totals or {}
    if ordering.slice is not None:
        return _running_aggregates_across_slices(df, ordering, sums, maxima, totals)
    running_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(value).over(running_window).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(value).over(running_window).alias(name)
            for name, value in maxima.items()
        ),
        *(F.sum(value).over(full_window).alias(name) for name, value in totals.items()),
    )


def _lag_lead_across_slices(
    df: DataFrame, ordering: Ordering, previous: Sequence[str], following: Sequence[str]
) -> DataFrame:
    """Compute lag and lead within each slice, then across slices using only each slice's first and last row."""
    lag_expr = F.lag(F.struct(*previous))
    lead_expr = F.lead(F.struct(*following))
    slice_window = _slice_window(ordering).orderBy(*ordering.by)
    with_slice_neighbours = _repartition_by_slice(df, ordering).withColumns(
        {"_behind": lag_expr.over(slice_window), "_ahead": lead_expr.over(slice_window)}
    )

    is_boundary = F.col("_behind").isNull() | F.col("_ahead").isNull()
    boundary_window = _cross_slice_window(ordering, is_boundary).orderBy(*ordering.by)
    with_neighbours = with_slice_neighbours.withColumns(
        {
            "_behind": F.coalesce("_behind", lag_expr.over(boundary_window)),
            "_ahead": F.coalesce("_ahead", lead_expr.over(boundary_window)),
        }
    )
    return with_neighbours.select(
        *df.columns,
        *(
            F.col(f"_behind.{column}").alias(f"previous_{column}")
            for column in previous
        ),
        *(F.col(f"_ahead.{column}").alias(f"next_{column}") for column in following),
    )


def _running_aggregates_across_slices(
    df: DataFrame,
    ordering: Ordering,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    slice_window = _slice_window(ordering)
    running_window = slice_window.orderBy(*ordering.by)
    full_slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Compute per-slice aggregates and mark the first row of each slice as its summary row.
    with_slice_aggs = _repartition_by_slice(df, ordering).withColumns(
        {
            "_envoy": F.row_number().over(running_window) == 1,
            **{
                f"_{name}": F.sum(value).over(full_slice_window)
                for name, value in {**sums, **totals}.items()
            },
            **{
                f"_{name}": F.max(value).over(full_slice_window)
                for name, value in maxima.items()
            },
        }
    )

    # Aggregate across each key's slices using only the summary rows.
    is_summary_row = F.col("_envoy")
    summary_window = _cross_slice_window(ordering, is_summary_row).orderBy("_slice")
    prior_slices_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_slice_aggs = {
        **{name: F.sum(f"_{name}").over(prior_slices_window) for name in sums},
        **{name: F.max(f"_{name}").over(prior_slices_window) for name in maxima},
        **{name: F.sum(f"_{name}").over(all_slices_window) for name in totals},
    }
    with_cross_slice_aggs = with_slice_aggs.withColumns(
        {
            f"_{name}": F.when(is_summary_row, value)
            for name, value in cross_slice_aggs.items()
        }
    )

    # Propagate the cross-slice aggregates from each summary row to the rest of its slice.
    propagated = {
        name: F.max(f"_{name}").over(full_slice_window) for name in cross_slice_aggs
    }
    results = {
        **{
            name: F.sum(v).over(running_window) + F.coalesce(propagated[name], F.lit(0))
            for name, v in sums.items()
        },
        **{
            name: F.greatest(F.max(v).over(running_window), propagated[name])
            for name, v in maxima.items()
        },
        **{name: propagated[name] for name in totals},
    }
    return with_cross_slice_aggs.select(
        *df.columns, *(value.alias(name) for name, value in results.items())
    )


def _repartition_by_slice(df: DataFrame, ordering: Ordering) -> DataFrame:
    # Repartition explicitly, or the window could reuse an existing partitioning by key alone and stay skewed.
    return df.withColumn("_slice", ordering.slice).repartition(*ordering.keys, "_slice")


def _slice_window(ordering: Ordering) -> WindowSpec:
    return Window.partitionBy(*ordering.keys, "_slice")


def _cross_slice_window(ordering: Ordering, condition: Column) -> WindowSpec:
    """Return a window that partitions rows matching ``condition`` by key, and all other rows by key and slice."""
    return Window.partitionBy(*ordering.keys, F.when(~condition, F.col("_slice")))
