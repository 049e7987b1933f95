"""Forecast daily purchase volume per merchant."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.rows import get_latest_versions
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

# Weekly decay factors: fast for a merchant's level, slow for growth and day-of-week seasonality.
_FAST_DECAY = 0.8
_SLOW_DECAY = 0.9
# Damping factor for growth, and its cap as a fraction of the level per week.
_GROWTH_DAMPING = 0.9
_MAX_GROWTH_RATE = 0.05
# Pseudo-count that shrinks each merchant's day-of-week seasonality towards the global seasonality.
_PRIOR_PURCHASES = 2000


def forecast_volumes(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Return a ``forecast`` for the next ``days``, given each merchant's ``count`` per ``date`` before ``start``.

    The merchant's exponentially smoothed weekly level is extrapolated at the global growth rate, then
    distributed over the week by the merchant's day-of-week seasonality. Small merchants are too noisy for
    individual growth or seasonality estimates, so they rely on estimates pooled across all merchants.
    """
    weeks_ago = F.floor((F.datediff(F.lit(start), "date") - 1) / 7)
    weekday_stats = (
        daily_counts.filter(F.col("date") < start)
        .groupBy("provider_slug", F.weekday("date").alias("weekday"))
        .agg(
            (F.max(weeks_ago) + 1).alias("weeks"),
            F.sum(F.col("count") * F.pow(_FAST_DECAY, weeks_ago)).alias("fast"),
            F.sum(F.col("count") * F.pow(_SLOW_DECAY, weeks_ago)).alias("slow"),
        )
    )
    merchant_stats = weekday_stats.groupBy("provider_slug").agg(
        _smoothed_level("fast", _FAST_DECAY).alias("level"),
        _smoothed_level("slow", _SLOW_DECAY).alias("older_level"),
        F.sum("slow").alias("evidence"),
        F.array(
            *(
                F.sum(F.when(F.col("weekday") == n, F.col("slow")).otherwise(0))
                for n in range(7)
            )
        ).alias("pattern"),
    )
    global_stats = merchant_stats.select(
        F.struct(
            (1 - F.try_divide(F.sum("older_level"), F.sum("level"))).alias("rise"),
            F.array(
                *(
                    F.try_divide(F.sum(F.get("pattern", n)), F.sum("evidence"))
                    for n in range(7)
                )
            ).alias("pattern"),
        )
    ).scalar()

    growth = (
        _GROWTH_DAMPING
        * F.col("common.rise")
        / (_mean_lag_weeks(_SLOW_DECAY) - _mean_lag_weeks(_FAST_DECAY))
    )
    growth = F.greatest(
        F.least(growth, F.lit(_MAX_GROWTH_RATE)), F.lit(-_MAX_GROWTH_RATE)
    )
    weeks_ahead = (
        _mean_lag_weeks(_FAST_DECAY) + (F.datediff("date", F.lit(start)) + 0.5) / 7
    )
    weekday = F.weekday("date")
    weekday_share = (
        F.get("pattern", weekday) + _PRIOR_PURCHASES * F.get("common.pattern", weekday)
    ) / (F.col("evidence") + _PRIOR_PURCHASES)
    forecast = F.greatest(
        F.col("level") * (1 + growth * weeks_ahead) * weekday_share, F.lit(0.0)
    )
    return (
        merchant_stats.withColumn("common", global_stats)
        .withColumn(
            "date",
            F.explode(
                F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
            ),
        )
        .select("provider_slug", "date", F.round(forecast, 6).alias("forecast"))
    )


def _smoothed_level(weighted_count_col: str, decay: float) -> Column:
    """Return an aggregate for the weighted mean of a merchant's weekly totals since its first purchase."""
    return F.sum(weighted_count_col) * (1 - decay) / (1 - F.pow(decay, F.max("weeks")))


def _mean_lag_weeks(decay: float) -> float:
    """Return the weighted mean age, in weeks, of the purchases in a smoothed level."""
    return decay / (1 - decay) + 0.5


@leaves_only_its_result
def merchant_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    held_out_months: int = 1,
    days: int = 28,
) -> DataFrame:
    """Forecast each merchant's daily purchases, with actuals and a seasonal naive baseline (last same weekday)."""
    start = settings.month_start(held_out_months)
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir)).dropna(
        subset="provider_slug"
    )
    daily = materialize(
        purchases.groupBy(
            "provider_slug", F.to_date("event_date_time").alias("date")
        ).count()
    )
    last_same_weekday = F.date_add(
        F.lit(start), F.datediff("date", F.lit(start)) % 7 - 7
    )
    return (
        forecast_volumes(daily, start, days)
        .withColumn("last_same_weekday", last_same_weekday)
        .join(
            daily.toDF("provider_slug", "date", "actual"),
            ["provider_slug", "date"],
            "left",
        )
        .join(
            daily.toDF("provider_slug", "last_same_weekday", "naive"),
            ["provider_slug", "last_same_weekday"],
            "left",
        )
        .fillna(0, ["actual", "naive"])
        .select("provider_slug", "date", "actual", "naive", "forecast")
    )
