"""Erase the identifiers of deleted users while retaining transaction amounts for finance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.joins import lookup_join
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables

IDENTIFIERS = ("user_id", "loyalty_id", "loyalty_card_id", "payment_account_id")

_VERSION_COLUMNS = ("event_id", "updated_date_time")

_log = logging.getLogger(__name__)


def find_deleted_users(user_events: DataFrame) -> DataFrame:
    """Return the users whose account was deleted and not recreated."""
    last_change = F.max_by("event_type", F.struct("event_date_time", "event_id"))
    return (
        user_events.filter(F.col("event_type").isin("CREATED", "DELETED"))
        .groupBy("user_id")
        .agg(last_change.alias("last_change"))
        .filter(F.col("last_change") == "DELETED")
        .select("user_id")
    )


def erase_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Null out the identifiers in the given users' transactions and set the ``erased`` flag on those rows."""
    flagged = lookup_join(
        transactions, users.withColumn("_erase", F.lit(True)), "user_id"
    )
    should_erase = F.col("_erase").isNotNull()
    redacted_cols = {
        column: F.when(~should_erase, F.col(column)) for column in IDENTIFIERS
    }
    return flagged.withColumns(
        {**redacted_cols, "erased": F.col("erased") | should_erase}
    ).drop("_erase")


def deleted_user_erasure(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase deleted users from ``retained.transactions`` and return the table. The source is never modified.

    The first run copies the source transactions into the table. Later runs add only new record versions, so erased
    values are never restored. The table is rewritten rather than upserted, as the values must be removed from the files.

    The library never deletes files written by an earlier run. Physical erasure is complete only after removing the
    directories that this job logs, which ``python -m stampbook unused`` also lists.
    """
    table = (warehouse or Warehouse.scratch(spark)).table("retained", "transactions")
    source = tables.TRANSACTIONS.read(spark, source_dir).withColumn(
        "erased", F.lit(False)
    )
    if table.exists():
        target = table.read()
        retained = target.unionByName(
            lookup_join(
                source,
                target.select(*_VERSION_COLUMNS).distinct(),
                _VERSION_COLUMNS,
                "anti",
            )
        )
    else:
        table.replace(source)
        retained = table.read()
    table.replace(
        erase_users(
            retained, find_deleted_users(tables.USER_EVENTS.read(spark, source_dir))
        )
    )
    table.discard_superseded()
    for folder in table.unused_folders():
        _log.warning(
            "%s may still hold erased values and is no longer used; remove it",
            folder.path,
        )
    return table.read().select(
        *_VERSION_COLUMNS, *IDENTIFIERS, "spend_amount", "erased"
    )
