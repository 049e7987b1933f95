"""Estimate the incremental spend caused by a voucher.

Vouchers are earned by spending, so their holders would spend more than others even without them. Each treated
card is therefore compared only with control cards that had similar spend and received no voucher (coarsened exact
matching). The estimate is causal only if recent spending is the sole confounder.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.analytics.spend import filter_by_currency
from stampbook.functions.time import MICROSECOND, truncate_to_month
from stampbook.models.members import with_plan
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.settings import DEFAULTS, Settings
from stampbook.sources import tables

_LOOK_BACK_MONTHS = 2
_Z_95 = 1.96


def build_card_month_panel(
    vouchers: DataFrame, purchases: DataFrame, ownership: DataFrame, today: date
) -> DataFrame:
    """Return one row per card and month with purchases, flagged as ``treated`` if a voucher was issued that month.

    The card must have had no voucher in the look-back period and must have an owner at the start of the next month.
    That month, whose spend is the ``outcome``, must be complete. Later vouchers do not exclude a card, as they are
    themselves a result of the outcome.
    """
    issued_vouchers = vouchers.filter(
        F.col("date_issued").isNotNull() & ~F.col("state").eqNullSafe("CANCELLED")
    )
    events = union_all(
        [
            purchases.select(
                "loyalty_card_id",
                truncate_to_month("event_date_time").alias("month"),
                "spend_amount",
            ),
            issued_vouchers.select(
                "loyalty_card_id",
                truncate_to_month("date_issued").alias("month"),
                "date_issued",
            ),
        ]
    )
    card_months = events.groupBy("loyalty_card_id", "month").agg(
        F.count("spend_amount").alias("purchases"),
        F.sum("spend_amount").alias("spend"),
        (F.count("date_issued") > 0).alias("treated"),
    )
    card_window = Window.partitionBy("loyalty_card_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    lookback_window = card_window.rangeBetween(-_LOOK_BACK_MONTHS, -1)
    outcome_window = card_window.rangeBetween(1, 1)
    panel = card_months.withColumns(
        {
            "earlier_purchases": F.coalesce(
                F.sum("purchases").over(lookback_window), F.lit(0)
            ),
            "treated_lately": F.coalesce(
                F.max("treated").over(lookback_window), F.lit(False)
            ),
            "outcome": F.coalesce(F.sum("spend").over(outcome_window), F.lit(0)).cast(
                "double"
            ),
            "next_month": F.add_months("month", 1),
        }
    ).filter(
        (F.col("purchases") > 0)
        & ~F.col("treated_lately")
        & (F.col("next_month") < today.replace(day=1))
    )
    # Round ownership intervals to the month starts they contain, so even a card with many owners has few distinct rows.
    intervals = ownership.select(
        F.col("loyalty_card_id").alias("owned_card"),
        F.add_months(
            truncate_to_month(F.col("valid_from") - F.lit(MICROSECOND)), 1
        ).alias("first_month"),
        truncate_to_month("valid_to").alias("last_month"),
    ).distinct()
    owned_next_month = F.col("next_month").between(
        F.col("first_month"), F.col("last_month")
    )
    return panel.join(
        intervals,
        (F.col("loyalty_card_id") == F.col("owned_card")) & owned_next_month,
        "semi",
    )


def estimate_effect(panel: DataFrame) -> DataFrame:
    """Estimate the mean ``extra_spend`` of treated cards over matched controls per plan, with a 95% CI.

    Cards are matched exactly on plan and month, and on log2 buckets of that month's purchase count and spend and
    of the prior purchase count. ``naive_difference`` is the unmatched estimate, which shows the selection bias.
    """
    treated = F.col("treated")
    outcome = F.col("outcome")
    buckets = [
        _log2_bucket(F.col("purchases")),
        _log2_bucket(F.col("earlier_purchases") + 1),
        _log2_bucket(F.col("spend")),
    ]
    strata = panel.groupBy("loyalty_plan_id", "month", *buckets).agg(
        F.count_if(treated).alias("treated"),
        F.count_if(~treated).alias("controls"),
        F.avg(F.when(treated, outcome)).alias("treated_mean"),
        F.avg(F.when(~treated, outcome)).alias("control_mean"),
        F.var_samp(outcome).alias("variance"),
    )
    controls = F.col("controls")
    matched = F.when((treated > 0) & (controls > 0), treated)

    def weighted_mean(column: str, weight: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col(column)), F.sum(weight))

    effect = weighted_mean("treated_mean", matched) - weighted_mean(
        "control_mean", matched
    )
    std_error = F.sqrt(
        F.sum(F.col("variance") * (matched + F.try_divide(matched**2, controls)))
    ) / F.sum(matched)
    estimates = {
        "spend_with_voucher": weighted_mean("treated_mean", matched),
        "spend_without_voucher": weighted_mean("control_mean", matched),
        "extra_spend": effect,
        "standard_error": std_error,
        "extra_spend_low": effect - _Z_95 * std_error,
        "extra_spend_high": effect + _Z_95 * std_error,
        "naive_difference": weighted_mean("treated_mean", treated)
        - weighted_mean("control_mean", controls),
    }
    plan_effects = strata.groupBy("loyalty_plan_id").agg(
        F.sum(treated).alias("treated_cards"),
        F.coalesce(F.sum(matched), F.lit(0)).alias("matched_cards"),
        F.sum(F.when(treated > 0, controls).otherwise(0)).alias("control_cards"),
        *(F.round(estimate, 4).alias(name) for name, estimate in estimates.items()),
    )
    return plan_effects.filter(F.col("treated_cards") > 0)


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(1))))


def voucher_causal_effect(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the causal effect of issuing a voucher on the following month's spend, per plan."""
    vouchers, transactions, ownership, cards = (
        source.read(spark, source_dir)
        for source in (
            tables.VOUCHERS,
            tables.TRANSACTIONS,
            tables.OWNERSHIP,
            tables.CARDS,
        )
    )
    purchases = filter_by_currency(get_latest_versions(transactions), settings.currency)
    panel = with_plan(
        build_card_month_panel(vouchers, purchases, ownership, settings.today),
        cards,
        "loyalty_plan_id",
    )
    return estimate_effect(panel.dropna(subset="loyalty_plan_id"))
