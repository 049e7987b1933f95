"""Incremental table of the latest version of every transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.rows import get_latest_versions
from stampbook.sinks.layout import Layout
from stampbook.sinks.tables import CHANGE_COLUMN, INSERT, UPDATE, Table
from stampbook.sinks.warehouse import Warehouse


def merge_transactions(
    warehouse: Warehouse, batch: DataFrame, batch_number: int
) -> Table:
    """Upsert a batch into ``incremental.transactions`` and return that table.

    New events are inserted. Existing events are updated only by a later version, so a replayed batch cannot undo
    a correction. Each row records the batch that inserted it and the batch that last changed it. Reads of the
    target table are pruned to three columns and the batch's ID ranges, and only changed rows are written.
    """
    table = warehouse.table("incremental", "transactions", Layout.by_id("event_id"))
    changes = get_latest_versions(batch)
    first_batch = F.lit(batch_number)
    change_type = F.lit(INSERT)
    if table.exists():
        existing = table.read_near(batch).select(
            "event_id",
            F.col("updated_date_time").alias("stored_version"),
            "first_batch",
        )
        is_new = F.col("stored_version").isNull()
        is_correction = F.col("updated_date_time") > F.col("stored_version")
        changes = changes.join(existing, "event_id", "left").filter(
            is_new | is_correction
        )
        first_batch = F.coalesce("first_batch", first_batch)
        change_type = F.when(is_new, INSERT).otherwise(UPDATE)
    audit_columns = {
        "first_batch": first_batch,
        "last_batch": F.lit(batch_number),
        CHANGE_COLUMN: change_type,
    }
    table.upsert(
        changes.withColumns(audit_columns).select(*batch.columns, *audit_columns),
        ["event_id"],
    )
    return table
