"""Incremental staging that holds card adds, removals and transactions for late-arriving users.

A full build sees all account events at once. An incremental batch does not, so dropping rows whose user arrives
later would lose them permanently. Instead, they are held indefinitely and released by the batch that delivers the
user. Every table commits the number of its last applied batch and skips batches that it has already applied.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.models.staging import distinct_users, of_users, typed_events
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import union_all
from stampbook.sinks.layout import Layout
from stampbook.sinks.tables import CHANGE_COLUMN, DELETE, INSERT, Table
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables
from stampbook.sources.reading import Source

USER_DEPENDENT_SOURCES = (tables.CARD_ADDS, tables.CARD_REMOVALS, tables.TRANSACTIONS)

_USER_LAYOUT = Layout.by_key("user_id")


def stage_load(
    warehouse: Warehouse, batch_by_source: Mapping[Source, DataFrame], batch_number: int
) -> None:
    """Apply a batch of account events and ``USER_DEPENDENT_SOURCES`` to the ``staged`` and ``held`` schemas.

    Batches are numbered consecutively from 1. Rerunning a completed batch is a no-op; an interrupted one is resumed.
    """
    last_completed_batch = _get_held_table(warehouse, USER_DEPENDENT_SOURCES[-1]).note(
        "batch", 0
    )
    if not 1 <= batch_number <= last_completed_batch + 1:
        raise ValueError(
            f"load {last_completed_batch + 1} is due, not load {batch_number}"
        )
    if batch_number <= last_completed_batch:
        return
    known_users = warehouse.table("staged", "known_users", _USER_LAYOUT)
    if known_users.note("batch", 0) < batch_number:
        new_users = distinct_users(
            typed_events(batch_by_source[tables.USER_EVENTS])
        ).dropna()
        if known_users.exists():
            new_users = new_users.join(
                known_users.read_near(new_users, whole_if_smaller=True),
                "user_id",
                "anti",
            )
        known_users.append(new_users, batch=batch_number)
    for source in USER_DEPENDENT_SOURCES:
        incoming = batch_by_source[source].withColumn(
            "arrived_batch", F.lit(batch_number)
        )
        _stage_or_hold_rows(
            incoming,
            known_users,
            warehouse.table("staged", source.name),
            _get_held_table(warehouse, source),
            batch_number,
        )


def staging_status(warehouse: Warehouse) -> DataFrame:
    """Return every loaded row with its ``source``, ``arrived_batch`` and ``staged_batch`` (null while held)."""
    source_dfs = (
        table.read().withColumn("source", F.lit(source.name))
        for source in USER_DEPENDENT_SOURCES
        for table in (
            warehouse.table("staged", source.name),
            _get_held_table(warehouse, source),
        )
    )
    passthrough_columns = ["event_id", "updated_date_time", "user_id"]
    return union_all(source_dfs).select(
        "source", *passthrough_columns, "arrived_batch", "staged_batch"
    )


def _get_held_table(warehouse: Warehouse, source: Source) -> Table:
    return warehouse.table("held", source.name, _USER_LAYOUT)


def _stage_or_hold_rows(
    incoming: DataFrame,
    known_users: Table,
    staged: Table,
    held: Table,
    batch_number: int,
) -> None:
    """Stage rows for known users and hold the rest.

    Rows are staged before they are deleted from the held table, so a failure between the two writes loses no data.
    """
    users = known_users.read_near(incoming, whole_if_smaller=True)
    new_users = known_users.read_last_write()
    if staged.note("batch", 0) >= batch_number:
        _update_held_table(
            lookup_join(incoming, users, "user_id", "anti"), staged, held, batch_number
        )
        return
    released = (
        of_users(held.read_near(new_users), new_users)
        if held.exists()
        else incoming.limit(0)
    )
    audit_columns = {"staged_batch": F.lit(batch_number)}
    candidates = lookup_join(
        incoming, users.withColumns(audit_columns), "user_id"
    ).unionByName(released.withColumns(audit_columns))
    with staged.append_where(
        candidates, F.col("staged_batch").isNotNull(), batch=batch_number
    ) as unmatched:
        _update_held_table(unmatched.drop("staged_batch"), staged, held, batch_number)


def _update_held_table(
    unmatched: DataFrame, staged: Table, held: Table, batch_number: int
) -> None:
    """Insert ``unmatched`` rows into the held table and delete the users whose earlier rows this batch has staged."""
    released = (
        staged.read_last_write().filter(F.col("arrived_batch") < batch_number)
        if held.exists()
        else unmatched.limit(0)
    )
    deletes = distinct_users(released).withColumn(CHANGE_COLUMN, F.lit(DELETE))
    held.upsert(
        union_all([unmatched.withColumn(CHANGE_COLUMN, F.lit(INSERT)), deletes]),
        ["user_id"],
        batch=batch_number,
    )
