"""Maximum value over the intervals that contain a timestamp, computed without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.functions.time import HOUR, MICROSECOND, to_ticks
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import Ordering, with_running_aggregates
from stampbook.operators.rows import union_all


def with_interval_max(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each distinct point the maximum ``value_col`` of its key's intervals that contain it, bounds inclusive.

    The cost is linear even if thousands of intervals overlap. Time is divided into buckets of power-of-two sizes.
    Each interval is split at the coarsest bucket boundary inside it, giving a suffix of one bucket and a prefix
    of the next. A running maximum, ascending in the first bucket and descending in the second, then covers each
    segment exactly. Each point probes one bucket of every size used by its key's intervals.
    """
    tick_ranges = intervals.filter(F.col(start_col) <= F.col(end_col)).select(
        key,
        value_col,
        to_ticks(start_col).alias("_first"),
        to_ticks(end_col).alias("_last"),
    )
    highest_differing_bit = (
        F.length(F.bin(F.col("_first").bitwiseXOR(F.col("_last") + 1))) - 1
    )
    tick_ranges = tick_ranges.withColumn("_bits", highest_differing_bit)
    has_second_segment = _bucket_index("_last") > _bucket_index("_first")
    segments = tick_ranges.select(
        key,
        value_col,
        "_bits",
        F.explode(F.array("_first", F.when(has_second_segment, F.col("_last")))).alias(
            "_tick"
        ),
    ).dropna(subset="_tick")

    bucket_sizes = tick_ranges.groupBy(key).agg(F.collect_set("_bits").alias("_bits"))
    probes = lookup_join(points, bucket_sizes, key).select(
        *points.columns,
        F.explode_outer("_bits").alias("_bits"),
        to_ticks(time_col).alias("_tick"),
    )

    is_ascending = F.coalesce(_bucket_index("_tick") % 2 == 0, F.lit(True))
    bucketed = union_all([probes, segments]).withColumns(
        {
            "_cell": _bucket_index("_tick"),
            "_place": F.when(is_ascending, F.col("_tick")).otherwise(-F.col("_tick")),
        }
    )
    ordering = Ordering(
        [key, "_bits", "_cell"], ["_place"], F.expr(f"_place div {HOUR // MICROSECOND}")
    )
    with_running_max = with_running_aggregates(
        bucketed, ordering, sums={}, maxima={"_best": F.col(value_col)}
    )
    return (
        with_running_max.dropna(subset=time_col)
        .groupBy(*points.columns)
        .agg(F.max("_best").alias(value_col))
    )


def _bucket_index(tick_col: str) -> Column:
    return F.expr(f"shiftright({tick_col}, _bits)")
