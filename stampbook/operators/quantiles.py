"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.ordered import Ordering, with_running_aggregates

Position = Callable[[Column], Column]
"""Maps a group's size to the 1-based rank of the value to select, in ascending order."""

_BUCKETS_PER_LOG_UNIT = 256


def percentile(percent: int) -> Position:
    """Return the position function for a nearest-rank percentile: ``ceil(percent * n / 100)``."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def upper_middle(size: Column) -> Column:
    """Return the rank of the upper median. ``percentile(50)`` gives the lower median."""
    return F.shiftright(size, 1) + 1


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's count of non-null numeric values (``size``) and the value at each of the ``positions``.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This instead counts each
    distinct value, then computes a cumulative sum of the counts using narrow logarithmic buckets of the value.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    bucket = F.signum(value_col) * F.floor(
        F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    ranked = with_running_aggregates(
        value_counts,
        Ordering(keys, [value_col], bucket.cast("int")),
        sums={"_through": F.col("_count")},
        totals={"_size": F.col("_count")},
    )
    return ranked.groupBy(*keys).agg(
        F.max("_size").alias("size"),
        *(
            F.min(
                F.when(F.col("_through") >= position(F.col("_size")), F.col(value_col))
            ).alias(name)
            for name, position in positions.items()
        ),
    )
