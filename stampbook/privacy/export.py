"""Export the tenant's transactions as pseudonymized files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.text import hash_secret
from stampbook.models.finance import filter_signups_by_channel
from stampbook.models.staging import distinct_users
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import get_latest_versions
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables


def mask_transactions(
    transactions: DataFrame, user_events: DataFrame, users: DataFrame, channel: str
) -> DataFrame:
    """Return the transactions of a channel's users, with a salted hash of ``loyalty_id`` as the only user identifier."""
    channel_users = distinct_users(filter_signups_by_channel(user_events, channel))
    user_salts = channel_users.join(users.select("user_id", "salt"), "user_id", "left")
    month = F.format_string(
        "%04d-%02d", F.year("event_date_time"), F.month("event_date_time")
    )
    return lookup_join(transactions, user_salts, "user_id", "inner").select(
        "event_id",
        month.alias("export_month"),
        "event_date_time",
        hash_secret("loyalty_id", salt="salt").alias("member_token"),
        "provider_slug",
        "loyalty_plan_name",
        "spend_amount",
        "spend_currency",
    )


def tenant_masked_export(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the monthly CSV partitions of ``exports.tenant_transactions``, then read back and return the export."""
    masked = mask_transactions(
        get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir)),
        tables.USER_EVENTS.read(spark, source_dir),
        tables.USERS.read(spark, source_dir),
        settings.tenant_channel,
    )
    export = (warehouse or Warehouse.scratch(spark)).export(
        "tenant_transactions", folder_column="export_month"
    )
    export.replace(masked)
    return export.read(masked.schema)
