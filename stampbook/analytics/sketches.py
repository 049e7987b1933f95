"""Approximate aggregates for dashboards. Each task shuffles a few fixed-size sketches instead of raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import truncate_to_month
from stampbook.sinks.warehouse import Warehouse
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

# Log2 of the sketch sizes. The relative standard errors are about 0.8% and 0.6%, respectively.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 15
# This size keeps the normalised rank error below 0.1%.
_KLL_SIZE = 3200
_MERGE_GROUPS = 512


def build_member_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of loyalty ids per merchant and ``month``."""
    # Hash the ids first, because the sketch ignores empty strings.
    return (
        transactions.dropna(subset=["provider_slug", "loyalty_id"])
        .groupBy("provider_slug", truncate_to_month("event_date_time").alias("month"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("loyalty_id"), _HLL_LG_CONFIG_K).alias("sketch")
        )
    )


def estimate_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per merchant by month, quarter and year, using only the monthly sketches."""
    return (
        sketches.withColumn("period", F.explode(F.lit(["month", "quarter", "year"])))
        .groupBy(
            "provider_slug",
            "period",
            F.expr("trunc(month, period)").alias("period_start"),
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"))
    )


def estimate_percentiles(api_calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles per channel and day, and per channel (null date) by merging the daily sketches."""
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    estimates = (
        F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(percent / 100))
        .cast("double")
        .alias(f"p{percent}")
        for percent in (50, 95, 99)
    )
    return (
        api_calls.dropna(subset=["channel", "response_time"])
        .groupBy("channel", F.to_date("date_time").alias("date"))
        .agg(
            F.count("*").alias("calls"),
            F.kll_sketch_agg_bigint("response_time", _KLL_SIZE).alias("sketch"),
        )
        .groupingSets([["channel", "date"], ["channel"]], "channel", "date")
        .agg(F.sum("calls").alias("calls"), *estimates)
    )


def find_heavy_hitter_cards(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every card with at least ``min_share`` of its merchant's rows, and none with less than half of that."""
    # Tracking 20 / min_share cards limits the error in each card's estimated share to about min_share / 10.
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(loyalty_card_id, {max_items_tracked})")
    top_cards = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    return (
        transactions.dropna(subset=["provider_slug", "loyalty_card_id"])
        .groupBy("provider_slug", _merge_group())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("provider_slug")
        .agg(F.sum("rows").alias("merchant_rows"), top_cards.alias("top"))
        .select(
            "provider_slug",
            "merchant_rows",
            F.inline("top").alias("loyalty_card_id", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("merchant_rows"))
        .select("provider_slug", "loyalty_card_id", "merchant_rows", "estimated_rows")
    )


def estimate_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate shared and combined user counts for every merchant pair, from one theta sketch per merchant."""
    sketches = materialize(
        transactions.dropna(subset=["provider_slug", "user_id"])
        .groupBy("provider_slug", _merge_group())
        .agg(F.theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .groupBy("provider_slug")
        .agg(F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    # The non-equi self-join is intentional: the report needs every pair, and each side has one row per merchant.
    pairs = sketches.toDF("merchant_a", "a").join(
        sketches.toDF("merchant_b", "b"), F.expr("merchant_a < merchant_b")
    )
    return pairs.select(
        "merchant_a",
        "merchant_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_users"),
        F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_LG_NOM_ENTRIES)).alias(
            "combined_users"
        ),
    )


def _merge_group() -> Column:
    """Return a salt for two-stage merging, so no single task receives a merchant's sketch from every input file."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def approx_active_members(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly member sketches in ``summaries.active_members``, and estimate all periods from them."""
    table = (warehouse or Warehouse.scratch(spark)).table("summaries", "active_members")
    table.replace(build_member_sketches(tables.TRANSACTIONS.read(spark, source_dir)))
    return estimate_members(table.read())


def approx_api_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate API latency percentiles per channel, by day and overall."""
    return estimate_percentiles(tables.API_CALLS.read(spark, source_dir))


def approx_heavy_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cards with a disproportionate share of a merchant's transactions, such as house or abused cards."""
    return find_heavy_hitter_cards(tables.TRANSACTIONS.read(spark, source_dir))


@leaves_only_its_result
def approx_merchant_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the shared and combined audience of every pair of merchants."""
    return estimate_overlap(tables.TRANSACTIONS.read(spark, source_dir))
