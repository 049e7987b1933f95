"""Voucher lifecycle metrics and spend before and after redemption."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.analytics.spend import filter_by_currency
from stampbook.functions.text import hash_secret
from stampbook.functions.time import truncate_to_month
from stampbook.models.members import with_plan
from stampbook.operators.daily import compute_daily_totals, sum_overlapping_intervals
from stampbook.operators.joins import lookup_join
from stampbook.operators.periods import with_period_sums
from stampbook.operators.quantiles import (
    percentile,
    upper_middle,
    compute_exact_quantiles,
)
from stampbook.operators.rows import get_latest_versions
from stampbook.operators.skew import detect_skew_splits
from stampbook.settings import DEFAULTS, Settings
from stampbook.sources import tables


def summarise_redemptions(
    vouchers: DataFrame, cards: DataFrame, today: date
) -> DataFrame:
    """Summarise redeemed, lapsed and open vouchers per issue month, plan and earn type, deriving status from dates."""
    group_keys = ["issue_month", "loyalty_plan_id", "earn_type"]
    issue_date, redemption_date, expiry_date = (
        F.to_date(column) for column in ("date_issued", "date_redeemed", "expiry_date")
    )
    issued = with_plan(
        vouchers.filter(issue_date <= today).distinct(), cards, "loyalty_plan_id"
    ).withColumns(
        {
            "issue_month": truncate_to_month(issue_date),
            "days": F.when(
                redemption_date <= today, F.datediff(redemption_date, issue_date)
            ),
        }
    )
    lapsed_count = F.count_if(F.col("days").isNull() & (expiry_date <= today))
    counts = issued.groupBy(*group_keys).agg(
        F.count("*").alias("issued"),
        F.count("days").alias("redeemed"),
        lapsed_count.alias("lapsed"),
        (F.count("*") - F.count("days") - lapsed_count).alias("outstanding"),
        (F.count("days") / F.count("*")).alias("redemption_rate"),
    )
    median_bounds = compute_exact_quantiles(
        issued, group_keys, "days", {"lower": percentile(50), "upper": upper_middle}
    )
    return lookup_join(
        counts,
        median_bounds.select(
            *group_keys, ((F.col("lower") + F.col("upper")) / 2).alias("median_days")
        ),
        group_keys,
    )


def count_open_vouchers(
    vouchers: DataFrame, cards: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Count open vouchers and the distinct cards that hold them, per day and plan."""
    open_intervals = (
        vouchers.filter(
            F.col("date_issued").isNotNull() & ~F.col("state").eqNullSafe("CANCELLED")
        )
        .distinct()
        .withColumn("from_date", F.to_date("date_issued"))
        .withColumn("until_date", F.to_date(F.least("date_redeemed", "expiry_date")))
    )
    card_intervals = with_plan(
        sum_overlapping_intervals(
            open_intervals, ["loyalty_card_id"], {"held": F.lit(1)}
        ),
        cards,
        "loyalty_plan_id",
    )
    counts = {"open_vouchers": F.col("held"), "cards": F.lit(1)}
    return compute_daily_totals(
        card_intervals, ["loyalty_plan_id"], counts, calendar, today
    )


def spend_around_redemptions(
    vouchers: DataFrame, transactions: DataFrame, currency: str, period: timedelta
) -> DataFrame:
    """Aggregate a card's purchases over the ``period`` before each redemption and the ``period`` starting at it."""
    totals = with_period_sums(
        vouchers.select("loyalty_card_id", "date_redeemed").dropna().distinct(),
        "date_redeemed",
        filter_by_currency(get_latest_versions(transactions), currency),
        keys=["loyalty_card_id"],
        sums={"transactions": F.lit(1), "spend": F.col("spend_amount")},
        periods={"before": (-period, timedelta()), "after": (timedelta(), period)},
        lanes=detect_skew_splits("loyalty_card_id", vouchers, transactions),
    )
    return totals.withColumns(
        {
            name: F.col(name).cast("decimal(28,2)")
            for name in ("spend_before", "spend_after")
        }
    )


def find_irregular_redemptions(vouchers: DataFrame) -> DataFrame:
    """Return distinct redemptions made before issue, after expiry, or with a code already used by any card.

    If several cards tie for the first use of a code, all of them are flagged as reusing it.
    Codes are sensitive, so they are hashed the same way as in the masked voucher mart.
    """
    redeemed_at = F.col("date_redeemed")
    columns = [
        "loyalty_card_id",
        hash_secret("voucher_code").alias("voucher_code"),
        "date_issued",
        "expiry_date",
        redeemed_at,
    ]
    redemptions = vouchers.filter(redeemed_at.isNotNull()).select(*columns)
    code_uses = redemptions.dropna(subset="voucher_code").groupBy(
        "voucher_code", redeemed_at
    )
    first_uses = (
        code_uses.agg(
            (F.min("loyalty_card_id") < F.max("loyalty_card_id")).alias("is_shared")
        )
        .groupBy("voucher_code")
        .agg(
            F.min(redeemed_at).alias("first_use"),
            F.min_by("is_shared", redeemed_at).alias("first_is_shared"),
        )
    )
    flags = {
        "before_issue": redeemed_at < F.col("date_issued"),
        "after_expiry": redeemed_at > F.col("expiry_date"),
        "code_reused": (redeemed_at > F.col("first_use")) | F.col("first_is_shared"),
    }
    return (
        lookup_join(redemptions.distinct(), first_uses, "voucher_code")
        .select(
            *redemptions.columns,
            *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items())
        )
        .filter(F.greatest(*flags))
    )


def irregular_redemptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the voucher redemptions that should have been rejected at the point of sale."""
    return find_irregular_redemptions(tables.VOUCHERS.read(spark, source_dir))


def voucher_redemption_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per plan and issue month how many vouchers are redeemed, lapse unused or remain open."""
    vouchers = tables.VOUCHERS.read(spark, source_dir)
    return summarise_redemptions(
        vouchers, tables.CARDS.read(spark, source_dir), settings.today
    )


def vouchers_outstanding_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each plan's open vouchers, and the cards holding them, at the end of every day."""
    sources = (tables.VOUCHERS, tables.CARDS, tables.CALENDAR)
    return count_open_vouchers(
        *(source.read(spark, source_dir) for source in sources), settings.today
    )


def voucher_spend_before_after(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Compare a card's spend in the 30 days before and after each voucher redemption."""
    vouchers, transactions = (
        source.read(spark, source_dir)
        for source in (tables.VOUCHERS, tables.TRANSACTIONS)
    )
    return spend_around_redemptions(vouchers, transactions, settings.currency, period)
