"""Predict which vouchers will be redeemed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.time import DAY, timestamp_ntz_literal
from stampbook.learning.classifier import fit_logistic_regression, with_log_odds
from stampbook.models.members import with_plan
from stampbook.operators.periods import with_period_sums
from stampbook.operators.skew import detect_skew_splits
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

REDEMPTION_PERIOD = timedelta(days=30)


def predict_redemptions(
    vouchers: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Predict the ``probability`` of redemption within 30 days for each tracked voucher issued in the date range.

    Features are the plan, the earn type, the validity period and the card's activity before issue. The model is
    trained only on vouchers whose redemption period ended before ``start_date``.
    """
    issued_vouchers = materialize(
        with_plan(
            _build_voucher_features(vouchers, transactions), cards, "loyalty_plan_id"
        )
    )
    is_training = F.col("date_issued") + F.lit(
        REDEMPTION_PERIOD
    ) < timestamp_ntz_literal(start_date)
    encoded = issued_vouchers
    for category_col in ("loyalty_plan_id", "earn_type"):
        encoded = with_log_odds(
            encoded, issued_vouchers.filter(is_training), category_col, "redeemed"
        )
    features = [
        F.col("loyalty_plan_id_odds"),
        F.col("earn_type_odds"),
        F.log(F.datediff(F.to_date("expiry_date"), F.to_date("date_issued"))),
        F.log1p("purchases_before"),
        F.log1p("purchases_lately"),
        F.log1p("redemptions_before"),
    ]
    probability = fit_logistic_regression(
        encoded.filter(is_training), features, "redeemed"
    )
    return encoded.filter(
        F.to_date("date_issued").between(start_date, end_date)
    ).select(
        "loyalty_card_id",
        "voucher_code",
        "date_issued",
        "redeemed",
        probability.alias("probability"),
    )


def _build_voucher_features(vouchers: DataFrame, transactions: DataFrame) -> DataFrame:
    voucher_keys = ["loyalty_card_id", "voucher_code", "date_issued"]
    in_period = F.col("date_redeemed").between(
        F.col("date_issued"), F.col("date_issued") + F.lit(REDEMPTION_PERIOD)
    )
    issued_vouchers = (
        vouchers.filter("redemption_tracked")
        .dropna(subset=voucher_keys)
        .groupBy(*voucher_keys)
        .agg(
            (F.count_if(in_period) > 0).alias("redeemed"),
            F.min("earn_type").alias("earn_type"),
            F.min("expiry_date").alias("expiry_date"),
        )
    )
    card_activity = (
        transactions.select(
            "loyalty_card_id", "event_date_time", F.lit(1).alias("is_purchase")
        )
        .union(vouchers.select("loyalty_card_id", "date_redeemed", F.lit(0)))
        .dropna()
        .distinct()
    )
    return with_period_sums(
        issued_vouchers,
        "date_issued",
        card_activity,
        keys=["loyalty_card_id"],
        sums={
            "purchases": F.col("is_purchase"),
            "redemptions": 1 - F.col("is_purchase"),
        },
        periods={
            "before": (None, timedelta()),
            "lately": (-REDEMPTION_PERIOD, timedelta()),
        },
        lanes=detect_skew_splits("loyalty_card_id", vouchers, transactions),
    )


@leaves_only_its_result
def voucher_redemption_model(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    held_out_months: int = 6,
) -> DataFrame:
    """Predict at issue time whether a voucher will be redeemed within 30 days.

    Vouchers issued in the last complete month or later are excluded, as their outcome is not yet known.
    """
    sources = (
        source.read(spark, source_dir)
        for source in (tables.VOUCHERS, tables.CARDS, tables.TRANSACTIONS)
    )
    return predict_redemptions(
        *sources, settings.month_start(held_out_months), settings.month_start(1) - DAY
    )
