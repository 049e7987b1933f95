"""Growth of the user base per brand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.models.members import MEMBERS
from stampbook.operators.joins import lookup_join
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables


def count_registrations(user_events: DataFrame) -> DataFrame:
    """Count account creations and deletions per day and brand, using the brand recorded on the event."""
    event_type = F.col("event_type")
    return (
        user_events.filter(F.col("brand").isNotNull())
        .groupBy(F.to_date("event_date_time").alias("date"), "brand")
        .agg(
            F.count_if(event_type == "CREATED").alias("daily_registrations"),
            F.count_if(event_type == "DELETED").alias("daily_deregistrations"),
        )
    )


def build_card_holding_periods(
    user_events: DataFrame, card_adds: DataFrame, card_removals: DataFrame
) -> DataFrame:
    """Return one row per user who ever held a card, with ``started`` and ``ended`` (null if ongoing) dates.

    Only cards added on or after the account's first creation date count. The period ends at the account's last
    deletion, or earlier once every added card has a removal through the channel that added it.
    """
    event_date = F.to_date("event_date_time")
    event_type = F.col("event_type")
    card_keys = ["user_id", "loyalty_card_id", "channel"]
    accounts = (
        user_events.filter(event_type.isin("CREATED", "DELETED"))
        .groupBy("user_id")
        .agg(
            F.min(F.when(event_type == "CREATED", event_date)).alias("created"),
            F.max(F.when(event_type == "DELETED", event_date)).alias("deleted"),
        )
    )
    removals = (
        card_removals.dropna(subset=card_keys)
        .groupBy(*card_keys)
        .agg(F.max(event_date).alias("removed"))
    )
    adds = card_adds.filter(event_type == "SUCCESS").select(
        *card_keys, event_date.alias("added")
    )
    valid_adds = lookup_join(adds, accounts, "user_id", "inner").filter(
        F.col("added") >= F.col("created")
    )
    all_removed_date = F.when(
        F.bool_and(F.col("removed").isNotNull()), F.max("removed")
    )
    return (
        lookup_join(valid_adds, removals, card_keys)
        .groupBy("user_id")
        .agg(
            F.min("added").alias("started"),
            F.least(all_removed_date, F.max("deleted")).alias("ended"),
        )
    )


def count_card_holders(
    user_events: DataFrame,
    card_adds: DataFrame,
    card_removals: DataFrame,
    members: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Count users who start and stop holding cards per day and brand, with a running total.

    The report covers the earliest start date through the latest end date. Users without a brand are not counted;
    a day with only such users, or with no users, gets one row of zeros with a null brand.
    """
    holders = build_card_holding_periods(user_events, card_adds, card_removals).join(
        members, "user_id"
    )
    daily_changes = (
        holders.withColumn("brand", F.explode_outer("brands"))
        .unpivot("brand", ["started", "ended"], "move", "date")
        .groupBy("date", "brand")
        .agg(
            *(
                F.count_if(F.col("move") == change_type).alias(change_type)
                for change_type in ("started", "ended")
            )
        )
    )
    date_bounds = daily_changes.select(
        F.struct(
            F.min(F.when(F.col("started") > 0, F.col("date"))).alias("first"),
            F.max(F.when(F.col("ended") > 0, F.col("date"))).alias("last"),
        )
    ).scalar()
    report_dates = calendar.select("date").filter(
        F.col("date").between(date_bounds["first"], date_bounds["last"])
    )

    has_brand = F.col("brand").isNotNull()
    created, deleted = (
        F.when(has_brand, F.col(change_type)).otherwise(0)
        for change_type in ("started", "ended")
    )
    return report_dates.join(daily_changes, "date", "left").select(
        "date",
        "brand",
        created.alias("lc_users_created"),
        deleted.alias("lc_users_deleted"),
        (created - deleted).alias("daily_change_in_lc_users"),
        F.sum(created - deleted)
        .over(Window.partitionBy("brand").orderBy("date"))
        .alias("total_lc_users_count"),
    )


USER_DAILY_REGISTRATIONS = Mart(
    "user_daily_registrations",
    count_registrations,
    (staging.USER_EVENTS,),
    schema="dashboards_anon",
    table="user_status",
)
USERS_WITH_CARD_RUNNING = Mart(
    "users_with_card_running",
    count_card_holders,
    (
        staging.CREATIONS_AND_DELETIONS,
        staging.SUCCESSFUL_ADDS,
        tables.CARD_REMOVALS,
        MEMBERS,
        staging.CALENDAR,
    ),
    schema="dashboards_anon",
    table="user_with_lc",
)


def user_daily_registrations(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the accounts created and deleted per day and brand."""
    return publish(USER_DAILY_REGISTRATIONS, spark, source_dir, settings, warehouse)


def users_with_card_running(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish how many users start and stop holding any card, with a running total per brand."""
    return publish(USERS_WITH_CARD_RUNNING, spark, source_dir, settings, warehouse)
