"""Reconciliation checks that compare totals and explain discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.money import to_decimal_amount, total
from stampbook.models.finance import TRANSACTIONS_ENRICHED
from stampbook.models.members import MEMBERS
from stampbook.operators.joins import lookup_join
from stampbook.plans.model import FrameRegistry
from stampbook.sources import tables


def find_unbalanced_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales whose ``sale_value`` differs from the sum of ``line_value``, or that have no lines or no header."""
    line_totals = lines.groupBy("sale_id").agg(
        F.sum("line_value").alias("line_total"), F.lit(True).alias("has_lines")
    )
    reason = (
        F.when(F.col("has_lines").isNull(), "no_lines")
        .when(F.col("has_header").isNull(), "no_header")
        .when(F.col("sale_value") != F.col("line_total"), "mismatch")
    )
    return (
        headers.withColumn("has_header", F.lit(True))
        .join(line_totals, "sale_id", "full")
        .select(
            "sale_id",
            F.col("sale_value").cast("decimal(18,2)"),
            F.col("line_total").cast("decimal(38,4)"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def explain_spend_differences(
    transactions: DataFrame, mart: DataFrame, members: DataFrame
) -> DataFrame:
    """Compare daily source and mart totals, reporting spend dropped for unknown users or duplicated across brands."""
    amount = F.col("spend_amount")
    brands = F.col("brands")
    source_totals = (
        lookup_join(transactions, members, "user_id")
        .groupBy(F.to_date("event_date_time").alias("date"))
        .agg(
            F.count("*").alias("source_rows"),
            total(amount).alias("source_spend"),
            total(F.when(brands.isNull(), amount)).alias("dropped_spend"),
            total(F.when(F.size(brands) > 1, amount * (F.size(brands) - 1))).alias(
                "copied_spend"
            ),
        )
    )
    mart_totals = mart.groupBy("date").agg(
        F.count("*").alias("mart_rows"), total(amount).alias("mart_spend")
    )
    is_balanced = (F.col("source_rows") == F.col("mart_rows")) & (
        F.col("source_spend") == F.col("mart_spend")
    )
    return (
        source_totals.join(mart_totals, "date", "left")
        .fillna(0, ["mart_rows", "mart_spend"])
        .select(
            "date",
            "source_rows",
            "mart_rows",
            "source_spend",
            "mart_spend",
            "dropped_spend",
            "copied_spend",
        )
        .withColumn("balanced", is_balanced)
    )


def sale_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales whose header total differs from the line total at list price, or that have no header or no lines."""
    headers = tables.SALES.read(spark, source_dir).select(
        F.col("o_orderkey").alias("sale_id"),
        to_decimal_amount("o_totalprice").alias("sale_value"),
    )
    prices = tables.PRODUCTS.read(spark, source_dir).select(
        F.col("p_partkey").alias("l_partkey"),
        to_decimal_amount("p_retailprice").alias("price"),
    )
    lines = lookup_join(
        tables.SALE_LINES.read(spark, source_dir), prices, "l_partkey"
    ).select(
        F.col("l_orderkey").alias("sale_id"),
        (to_decimal_amount("l_quantity") * F.col("price")).alias("line_value"),
    )
    return find_unbalanced_sales(headers, lines)


def spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the transactions mart with its source by day and explain each discrepancy."""
    frames = FrameRegistry(spark, source_dir)
    return explain_spend_differences(
        frames[tables.TRANSACTIONS], frames[TRANSACTIONS_ENRICHED], frames[MEMBERS]
    )
