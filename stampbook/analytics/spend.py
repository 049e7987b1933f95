"""Reports for finance and fraud review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.money import total
from stampbook.functions.time import HOUR, MICROSECOND, truncate_to_month, to_ticks
from stampbook.models.finance import filter_signups_by_channel
from stampbook.models.members import with_plan
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import order_by_time, with_running_aggregates
from stampbook.operators.rows import get_latest_versions, union_all
from stampbook.operators.skew import detect_skew_splits
from stampbook.settings import DEFAULTS, Settings
from stampbook.sources import tables


def filter_by_currency(purchases: DataFrame, currency: str) -> DataFrame:
    """Return purchases that match ``currency`` exactly and have a non-null amount."""
    return purchases.filter(
        (F.col("spend_currency") == currency) & F.col("spend_amount").isNotNull()
    )


def get_internal_user_ids(users: DataFrame) -> DataFrame:
    """Return the user ids of staff and test accounts."""
    return users.filter(F.col("is_staff") | F.col("is_tester")).select("user_id")


def roll_up_spend(
    purchases: DataFrame,
    calendar: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    currency: str,
) -> DataFrame:
    """Roll up customer spend by financial year, quarter and company. The ``level`` column identifies subtotals."""
    period_cols = ["financial_year", "financial_quarter"]
    group_cols = [*period_cols, "loyalty_plan_company"]
    amount = F.col("spend_amount")
    refund = F.when(amount < 0, amount)
    dated_purchases = (
        lookup_join(
            purchases.filter(F.col("spend_currency") == currency),
            get_internal_user_ids(users),
            "user_id",
            "anti",
        )
        .withColumn("date", F.to_date("event_date_time"))
        .join(calendar.select("date", *period_cols), "date")
    )
    # Pre-aggregate per user, because the rollup replicates its input rows once per level.
    per_user = (
        with_plan(dated_purchases, cards, "loyalty_plan_company")
        .groupBy(*group_cols, "user_id")
        .agg(
            F.count("*").alias("count"),
            F.sum(amount).alias("net"),
            F.sum(refund).alias("refunds"),
        )
    )
    level = F.lit(["company", "quarter", "year", "total"])[F.bit_count(F.grouping_id())]
    totals = per_user.rollup(*group_cols).agg(
        level.alias("level"),
        F.sum("count").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        total("net").alias("net_spend"),
        total("refunds").alias("refunds"),
    )
    return totals.select(
        "level", *group_cols, "transactions", "users", "net_spend", "refunds"
    )


def rank_spenders(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` spenders per merchant and month. Spark applies the limit per task before shuffling."""
    partition_cols = ["report_month", "provider_slug"]
    spend_rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("spend"), "user_id")
    )
    return (
        purchases.dropna(subset=["user_id", "provider_slug"])
        .groupBy(
            truncate_to_month("event_date_time").alias("report_month"),
            "provider_slug",
            "user_id",
        )
        .agg(F.count("*").alias("transactions"), total("spend_amount").alias("spend"))
        .select(
            *partition_cols,
            spend_rank.alias("place"),
            "user_id",
            "transactions",
            "spend"
        )
        .filter(F.col("place") <= places)
    )


def find_duplicate_purchases(purchases: DataFrame, within: timedelta) -> DataFrame:
    """Find purchases made at most ``within`` after another with the same card, store, amount and currency.

    Purchases are compared in time buckets of at least an hour, and those near the end of a bucket are replicated
    into the next. A hot key such as a house card therefore needs only one shuffle and no large window partition.
    """
    event_time = F.col("event_date_time")
    bucket_size = max(HOUR, within)
    event_bucket = to_ticks(event_time, bucket_size)
    buckets = F.array_distinct(
        F.array(event_bucket, to_ticks(event_time + F.lit(within), bucket_size))
    )
    match_keys = ["loyalty_card_id", "merchant_id", "spend_amount"]
    bucket_window = Window.partitionBy(*match_keys, "spend_currency", "slot").orderBy(
        event_time, "event_id"
    )
    return (
        purchases.dropna(subset=match_keys)
        .filter(F.col("spend_amount") > 0)
        .withColumn("slot", F.explode(buckets))
        .withColumns(
            {
                "previous_event_id": F.lag("event_id").over(bucket_window),
                "gap_microseconds": to_ticks(event_time)
                - to_ticks(F.lag(event_time).over(bucket_window)),
            }
        )
        .filter(
            (F.col("slot") == event_bucket)
            & (F.col("gap_microseconds") <= within // MICROSECOND)
        )
        .select("event_id", "previous_event_id", *match_keys, "gap_microseconds")
    )


def find_excess_refunds(transactions: DataFrame) -> DataFrame:
    """Find refunds that leave a card with negative net spend for that merchant and currency.

    ``balance`` is the running net spend up to and including the refund's timestamp.
    """
    account_keys = ["loyalty_card_id", "provider_slug", "spend_currency"]
    amount = F.col("spend_amount")
    purchases = (
        get_latest_versions(transactions)
        .select("event_id", "event_date_time", *account_keys, amount)
        .dropna()
    )
    balances = union_all(
        with_running_aggregates(
            split.gather(purchases),
            order_by_time(account_keys, "event_date_time", hot=split.is_hot),
            {"balance": amount},
        )
        for split in detect_skew_splits("loyalty_card_id", transactions)
    )
    balance = F.col("balance").cast("decimal(28,2)")
    return balances.filter((amount < 0) & (balance < 0)).withColumn("balance", balance)


def restate_active_members(
    transactions: DataFrame, user_events: DataFrame, channel: str
) -> DataFrame:
    """Count a tenant's active members per month and merchant, both at month close and including late-arriving data."""
    loaded_at = F.col("inserted_date_time")
    signups = (
        filter_signups_by_channel(user_events, channel)
        .groupBy("user_id")
        .agg(F.min(loaded_at).alias("signup_loaded"))
    )
    members = (
        lookup_join(transactions, signups, "user_id", "inner")
        .groupBy(
            truncate_to_month("event_date_time").alias("report_month"),
            F.col("provider_slug").alias("merchant"),
            "loyalty_id",
        )
        .agg(F.min(F.greatest(loaded_at, "signup_loaded")).alias("billable_from"))
    )
    is_on_time = truncate_to_month("billable_from") <= F.col("report_month")
    return members.groupBy("report_month", "merchant").agg(
        F.count(F.when(is_on_time, F.col("loyalty_id"))).alias("members_at_close"),
        F.count("loyalty_id").alias("final_members"),
        F.count(F.when(~is_on_time, F.col("loyalty_id"))).alias("late_members"),
    )


def financial_period_spend(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report spend by financial year, quarter and company, excluding staff and test accounts."""
    transactions, calendar, cards, users = (
        source.read(spark, source_dir)
        for source in (tables.TRANSACTIONS, tables.CALENDAR, tables.CARDS, tables.USERS)
    )
    return roll_up_spend(
        get_latest_versions(transactions), calendar, cards, users, settings.currency
    )


def top_spenders(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """List the highest-spending users per merchant and month."""
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir))
    return rank_spenders(filter_by_currency(purchases, settings.currency), places)


def double_tap_suspects(
    spark: SparkSession, source_dir: str, within: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find likely duplicate charges. Redelivered events and corrections are not flagged."""
    return find_duplicate_purchases(
        get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir)), within
    )


def unbacked_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find refunds that exceed the card's cumulative net spend with the merchant, for abuse review."""
    return find_excess_refunds(tables.TRANSACTIONS.read(spark, source_dir))


def revenue_share_restatement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare billable active members at each month's close with the final count including late-arriving rows."""
    transactions = tables.TRANSACTIONS.read(spark, source_dir)
    return restate_active_members(
        transactions,
        tables.USER_EVENTS.read(spark, source_dir),
        settings.tenant_channel,
    )
