"""Detect anomalous purchases relative to card and store baselines.

Baselines are hierarchical: a store's is shrunk towards its plan's, and a card's towards those of its stores.
Store and card baselines are leave-one-out, so that an outlier cannot mask itself by shifting its own baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models.members import with_plan
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

# Weight of the prior from the parent level, as a pseudo-count of purchases.
_PRIOR_PURCHASES = 8
# Variance floor, so that a store with a single price does not give every other amount an infinite score.
_MIN_VARIANCE = 0.01
_DAY_PARTS = 4


def score_purchases(purchases: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per purchase with an anomaly ``score``, the sum of three negative log-likelihoods.

    The components are the amount (per currency, with refunds by absolute value), the time of day and the
    store. ``main_reason`` names the largest. Missing values add nothing to the score.
    """
    features = materialize(
        with_plan(purchases, cards, "loyalty_plan_id").select(
            *(
                "event_id",
                "event_date_time",
                "loyalty_card_id",
                "loyalty_plan_id",
                "merchant_id",
            ),
            *("spend_amount", "spend_currency"),
            F.log1p(F.abs("spend_amount")).alias("size"),
            F.floor(F.hour("event_date_time") * _DAY_PARTS / 24)
            .cast("int")
            .alias("day_part"),
        )
    )
    baselines = _with_store_baseline(features)
    adjusted = union_all(
        _adjust_baseline_for_card(split.gather(baselines), split)
        for split in detect_skew_splits("loyalty_card_id", features)
    )
    components = {
        "amount": F.coalesce(F.pow("amount_deviation", 2) / 2, F.lit(0.0)),
        "time": -F.log("time_chance"),
        "store": F.coalesce(-F.log("store_chance"), F.lit(0.0)),
    }
    named_scores = [
        F.struct(score.alias("surprise"), F.lit(name).alias("name"))
        for name, score in components.items()
    ]
    return adjusted.select(
        *(
            "event_id",
            "event_date_time",
            "loyalty_card_id",
            "merchant_id",
            "spend_amount",
            "spend_currency",
        ),
        F.round(F.expm1("usual_size"), 2).alias("usual_amount"),
        *(
            F.round(score, 6).alias(f"{name}_surprise")
            for name, score in components.items()
        ),
        F.round(sum(components.values()), 6).alias("score"),
        F.greatest(*named_scores)["name"].alias("main_reason"),
    )


def _with_store_baseline(purchases: DataFrame) -> DataFrame:
    """Add the store's leave-one-out baseline: the mean and variance of the log amount, and the day-part probability."""
    plan_keys = ["loyalty_plan_id", "spend_currency"]
    store_keys = ["merchant_id", "spend_currency"]
    plan_stats = purchases.groupBy(*plan_keys).agg(
        F.avg("size").alias("plan_size"), F.var_pop("size").alias("plan_variance")
    )
    aggregates = [
        expr.alias(name) for name, expr in _summary_aggregates("size").items()
    ]
    store_stats = (
        purchases.dropna(subset="merchant_id").groupBy(*store_keys).agg(*aggregates)
    )
    mean, variance = _shrink_to_prior(
        "size", F.col("plan_size"), F.col("plan_variance")
    )
    return lookup_join(
        lookup_join(purchases, materialize(plan_stats), plan_keys),
        materialize(store_stats),
        store_keys,
    ).select(
        *purchases.columns,
        mean.alias("store_size"),
        variance.alias("store_variance"),
        _day_part_probability(F.lit(1 / _DAY_PARTS)).alias("store_time_chance"),
    )


def _adjust_baseline_for_card(purchases: DataFrame, split: SkewSplit) -> DataFrame:
    """Adjust the store baseline by how far the card's other purchases deviate from their own store baselines."""
    purchases = purchases.withColumn("excess", F.col("size") - F.col("store_size"))
    aggregates = _summary_aggregates("excess")
    with_visits = split.with_aggregates(
        purchases,
        ["loyalty_card_id", "merchant_id"],
        {"visits": F.count("merchant_id")},
    )
    # Purchases with a null card ID are unrelated to each other, so null out their card-level aggregates.
    with_card_stats = split.with_aggregates(
        with_visits, ["loyalty_card_id"], aggregates
    ).withColumns(
        {
            name: F.when(F.col("loyalty_card_id").isNotNull(), F.col(name))
            for name in aggregates
        }
    )
    mean, variance = _shrink_to_prior("excess", F.lit(0.0), F.col("store_variance"))
    return with_card_stats.withColumns(
        {
            "usual_size": F.col("store_size") + mean,
            "amount_deviation": (F.col("excess") - mean) / F.sqrt(variance),
            "time_chance": _day_part_probability(F.col("store_time_chance")),
            "store_chance": F.nullif("visits", F.lit(0)) / F.col("purchases"),
        }
    )


def _summary_aggregates(value_col: str) -> dict[str, Column]:
    return {
        "purchases": F.count("*"),
        "values": F.count(value_col),
        "sum": F.sum(value_col),
        "squares": F.sum(F.col(value_col) * F.col(value_col)),
        **{
            f"in_part_{part}": F.count_if(F.col("day_part") == part)
            for part in range(_DAY_PARTS)
        },
    }


def _shrink_to_prior(
    value_col: str, prior_mean: Column, prior_variance: Column
) -> tuple[Column, Column]:
    """Return the group's leave-one-out mean and variance, shrunk towards the prior."""
    weight = F.col("values") - 1 + _PRIOR_PURCHASES
    mean = (F.col("sum") - F.col(value_col) + _PRIOR_PURCHASES * prior_mean) / weight
    mean_sq = (
        F.col("squares")
        - F.pow(value_col, 2)
        + _PRIOR_PURCHASES * (prior_variance + prior_mean**2)
    ) / weight
    variance = F.coalesce(mean_sq - mean**2, prior_variance)
    return F.coalesce(mean, prior_mean), F.greatest(variance, F.lit(_MIN_VARIANCE))


def _day_part_probability(prior: Column) -> Column:
    other_count = (
        F.get(F.array(*(f"in_part_{part}" for part in range(_DAY_PARTS))), "day_part")
        - 1
    )
    return F.coalesce(
        (other_count + _PRIOR_PURCHASES * prior)
        / (F.col("purchases") - 1 + _PRIOR_PURCHASES),
        prior,
    )


@leaves_only_its_result
def unusual_transaction_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each purchase by its deviation from the card and store baselines, for abuse review."""
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir))
    return score_purchases(purchases, tables.CARDS.read(spark, source_dir))
