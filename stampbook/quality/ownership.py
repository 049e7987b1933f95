"""Checks on card ownership history. Both bounds of an ownership interval are inclusive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.time import MICROSECOND
from stampbook.operators.covering import with_interval_max
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import order_by_time, with_running_aggregates
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.operators.skew import detect_skew_splits
from stampbook.sources import tables

_CARD, _AT = "loyalty_card_id", "event_date_time"


def audit_intervals(ownership: DataFrame) -> DataFrame:
    """Count distinct intervals, invalid intervals, owners, peak concurrent owners and gaps for each card."""
    return union_all(
        _compute_interval_stats(split.gather(ownership).distinct(), split.is_hot)
        for split in detect_skew_splits(_CARD, ownership)
    )


def _compute_interval_stats(intervals: DataFrame, hot: bool) -> DataFrame:
    is_valid = F.coalesce(F.col("valid_from") <= F.col("valid_to"), F.lit(False))
    counts = intervals.groupBy(_CARD).agg(
        F.count("*").alias("spans"),
        F.count_if(~is_valid).alias("invalid_spans"),
        F.count_distinct(F.when(is_valid, F.col("user_id"))).alias("owners"),
    )
    timeline = (
        _sweep(_count_interval_boundaries(intervals.filter(is_valid)), hot)
        .groupBy(_CARD, _AT)
        .agg(
            F.sum("starts").alias("starts"),
            F.max("open_spans").alias("open_spans"),
            F.max("owners").alias("owners"),
        )
    )
    is_island_start = (F.col("starts") > 0) & (F.col("starts") == F.col("open_spans"))
    coverage_stats = timeline.groupBy(_CARD).agg(
        F.max("owners").alias("peak_owners"),
        (F.count_if(is_island_start) - 1).alias("gaps"),
    )
    return counts.join(coverage_stats, _CARD, "left").fillna(0, ["peak_owners", "gaps"])


def check_owners(
    purchases: DataFrame, ownership: DataFrame, max_history_size: int = 32
) -> DataFrame:
    """Return the card's owner count and latest owner as of each purchase, and whether the purchaser was an owner.

    Nearly all cards have at most ``max_history_size`` intervals, which are joined to purchases as an array. For
    other cards, purchases and intervals are unioned and scanned in time order to avoid a many-to-many join.
    """
    purchases = purchases.select("event_id", _CARD, "user_id", _AT)
    intervals = ownership.filter(
        F.col("user_id").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
    # The maximum claim has the latest valid_from, with ties broken by the lowest user_id.
    claim = F.struct("valid_from", F.bitwise_not("user_id").alias("tie"), "user_id")
    intervals = intervals.select(
        _CARD, "user_id", "valid_from", "valid_to", claim.alias("claim")
    )

    row_number = F.row_number().over(Window.partitionBy(_CARD).orderBy("valid_from"))
    histories = (
        intervals.withColumn("place", row_number)
        .filter(F.col("place") <= max_history_size + 1)
        .groupBy(_CARD)
        .agg(F.collect_list(F.struct("claim", "valid_to")).alias("history"))
    )
    has_long_history = F.coalesce(F.size("history") > max_history_size, F.lit(False))
    checked = _check_owners_by_history_array(
        lookup_join(purchases, histories, _CARD).filter(~has_long_history)
    )
    long_history_cards = histories.filter(has_long_history)
    if not long_history_cards.isEmpty():
        long_history_dfs = (
            lookup_join(df, long_history_cards, _CARD, "semi")
            for df in (purchases, intervals)
        )
        checked = union_all([checked, _check_owners_by_window(*long_history_dfs)])

    verdict = (
        F.when(F.col("owners") == 0, "no_owner")
        .when(F.col("is_owner"), "owner")
        .otherwise("other")
    )
    return checked.select(
        "event_id",
        _CARD,
        "user_id",
        "owners",
        F.col("claim.user_id").alias("owner_user_id"),
        verdict.alias("verdict"),
    )


def _check_owners_by_history_array(purchases: DataFrame) -> DataFrame:
    def contains_event_time(interval: Column) -> Column:
        return F.col(_AT).between(interval["claim"]["valid_from"], interval["valid_to"])

    with_active_claims = purchases.withColumn(
        "claims", F.filter("history", contains_event_time)["claim"]
    )
    return with_active_claims.withColumns(
        {
            "owners": F.coalesce(
                F.array_size(F.array_distinct("claims.user_id")), F.lit(0)
            ).cast("long"),
            "is_owner": F.array_contains("claims.user_id", F.col("user_id")),
            "claim": F.array_max("claims"),
        }
    )


def _check_owners_by_window(purchases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Check ownership by forward-filling the maximum claim, which only changes at interval boundaries."""
    boundaries = with_interval_max(
        _count_interval_boundaries(intervals),
        intervals,
        _CARD,
        _AT,
        "valid_from",
        "valid_to",
        "claim",
    )
    timeline = union_all([boundaries, purchases]).fillna(0, ["starts", "ends"])
    running_totals = _sweep(
        timeline,
        hot=True,
        last_boundary=F.when(F.col("event_id").isNull(), F.struct(_AT, "claim")),
    )
    return running_totals.dropna(subset="event_id").select(
        *purchases.columns,
        "owners",
        (F.col("own_spans") > 0).alias("is_owner"),
        "last_boundary.claim"
    )


def _count_interval_boundaries(intervals: DataFrame) -> DataFrame:
    """Count interval starts and ends per card, user and timestamp. Ends fall one microsecond after ``valid_to``."""
    exclusive_end = F.col("valid_to") + F.lit(MICROSECOND)
    boundaries = F.stack(
        F.lit(2), "valid_from", F.lit(True), exclusive_end, F.lit(False)
    ).alias(_AT, "is_start")
    return (
        intervals.select(_CARD, "user_id", boundaries)
        .groupBy(_CARD, "user_id", _AT)
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
        )
    )


def _sweep(timeline: DataFrame, hot: bool, **maxima: Column) -> DataFrame:
    """Add running counts of the user's and card's open intervals (``own_spans``, ``open_spans``) and of ``owners``.

    ``maxima`` are additional running maxima to compute per card in time order.
    """
    delta = F.col("starts") - F.col("ends")
    own_spans = F.col("own_spans")
    per_user = with_running_aggregates(
        timeline,
        order_by_time([_CARD, "user_id"], _AT, hot=hot),
        sums={"own_spans": delta},
    )
    owner_delta = F.when(
        F.col("user_id").isNotNull(),
        (own_spans > 0).cast("int") - (own_spans > delta).cast("int"),
    ).otherwise(0)
    sums = {"open_spans": delta, "owners": owner_delta}
    return with_running_aggregates(
        per_user, order_by_time([_CARD], _AT, hot=hot), sums, maxima
    )


def ownership_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit ownership for invalid intervals, overlaps and gaps, which cause duplicated or dropped vouchers."""
    return audit_intervals(tables.OWNERSHIP.read(spark, source_dir))


def transaction_owner_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the card's owner at the time of each purchase and flag purchases attributed to another user."""
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir))
    return check_owners(purchases, tables.OWNERSHIP.read(spark, source_dir))
