"""Staging views that prepare the source tables for the marts.

A user is *known* once they have an account event with a non-null ``event_type``. Account events with a null
type are dropped as noise, as are the card adds, removals and transactions of unknown users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import compute_row_counts
from stampbook.plans.model import FrameRegistry, View
from stampbook.sources import tables

_ADD_DETAIL_COLUMNS = (
    "is_most_recent",
    "origin",
    "email_domain",
    "inserted_date_time",
    "updated_date_time",
)


def typed_events(user_events: DataFrame) -> DataFrame:
    """Filter to account events with a non-null ``event_type``."""
    return user_events.filter(F.col("event_type").isNotNull())


def distinct_users(user_events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return user_events.select("user_id").distinct()


def of_users(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``facts`` to the given ``users`` with a semi join on ``user_id``."""
    return lookup_join(facts, users, "user_id", "semi")


def creations_and_deletions(user_events: DataFrame) -> DataFrame:
    """Return the small subset of events that create or delete an account, with the columns that marts use."""
    columns = [
        "event_id",
        "event_date_time",
        "event_type",
        "user_id",
        "external_user_ref",
        "channel",
        "brand",
    ]
    return user_events.filter(F.col("event_type").isin("CREATED", "DELETED")).select(
        *columns
    )


def successful_adds(card_adds: DataFrame) -> DataFrame:
    """Return successful card adds, including those of unknown users, with the columns that marts use."""
    return card_adds.filter(F.col("event_type") == "SUCCESS").drop(*_ADD_DETAIL_COLUMNS)


def tenant_adds(card_adds: DataFrame, *, tenant_channel: str) -> DataFrame:
    """Return the tenant channel's card adds, including those of unknown users, with the columns that marts use."""
    return card_adds.filter(F.col("channel") == tenant_channel).drop(
        *_ADD_DETAIL_COLUMNS
    )


def _passthrough(rows: DataFrame) -> DataFrame:
    return rows


USER_EVENTS = View("stg_user", typed_events, (tables.USER_EVENTS,))
KNOWN_USERS = View("known_users", distinct_users, (USER_EVENTS,), shared=True)
CARD_ADDS = View("stg_lc_add", of_users, (tables.CARD_ADDS, KNOWN_USERS))
CARD_REMOVALS = View("stg_lc_removed", of_users, (tables.CARD_REMOVALS, KNOWN_USERS))
TRANSACTIONS = View("stg_transaction", of_users, (tables.TRANSACTIONS, KNOWN_USERS))
STATUS_CHANGES = View("stg_lc_status_change", _passthrough, (tables.STATUS_CHANGES,))
VOUCHERS = View("stg_voucher", _passthrough, (tables.VOUCHERS,))
API_CALLS = View("stg_api_stats", _passthrough, (tables.API_CALLS,))
CARDS = View("stg_dim_loyalty_card", _passthrough, (tables.CARDS,))
OWNERSHIP = View("stg_card_ownership_scd", _passthrough, (tables.OWNERSHIP,))
USERS = View("stg_dim_user", _passthrough, (tables.USERS,))
CALENDAR = View("stg_dim_date", _passthrough, (tables.CALENDAR,))
STATUSES = View("stg_status_lookup", _passthrough, (tables.STATUSES,))

# Source subsets shared by several marts. Each is materialized once per build to avoid repeated source scans.
CREATIONS_AND_DELETIONS = View(
    "creations_and_deletions", creations_and_deletions, (USER_EVENTS,), shared=True
)
SUCCESSFUL_ADDS = View(
    "successful_adds", successful_adds, (tables.CARD_ADDS,), shared=True
)
TENANT_ADDS = View(
    "tenant_adds", tenant_adds, (tables.CARD_ADDS,), ("tenant_channel",), shared=True
)
KNOWN_SUCCESSFUL_ADDS = View(
    "known_successful_adds", of_users, (SUCCESSFUL_ADDS, KNOWN_USERS)
)

STAGING_VIEWS = (
    USER_EVENTS,
    CARD_ADDS,
    CARD_REMOVALS,
    TRANSACTIONS,
    STATUS_CHANGES,
    VOUCHERS,
    API_CALLS,
    CARDS,
    OWNERSHIP,
    USERS,
    CALENDAR,
    STATUSES,
)


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the twelve staged sources as temporary views and return row counts before and after staging."""
    registry = FrameRegistry(spark, source_dir)
    dfs_to_count, report_rows = {}, []
    for view in STAGING_VIEWS:
        source, staged_df = view.reads[0], registry[view]
        staged_df.createOrReplaceTempView(view.name)
        staged_relation = source if staged_df is registry[source] else view
        dfs_to_count |= {source.name: registry[source], staged_relation.name: staged_df}
        report_rows.append(
            F.struct(
                F.lit(source.name).alias("source"),
                F.col(source.name).alias("rows_read"),
                F.col(staged_relation.name).alias("rows_staged"),
                F.lit(len(staged_df.columns)).alias("staged_columns"),
            )
        )
    return compute_row_counts(dfs_to_count).select(F.inline(F.array(*report_rows)))


def staged_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return account events with a non-null ``event_type``."""
    return FrameRegistry(spark, source_dir)[USER_EVENTS]


def staged_card_adds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the card adds of known users."""
    return FrameRegistry(spark, source_dir)[CARD_ADDS]


def staged_card_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the card removals of known users."""
    return FrameRegistry(spark, source_dir)[CARD_REMOVALS]


def staged_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transactions of known users."""
    return FrameRegistry(spark, source_dir)[TRANSACTIONS]
