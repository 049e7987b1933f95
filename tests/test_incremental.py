"""Test that incremental loads produce the same table as a full load."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook import Settings
from stampbook.definitions import load_definition
from stampbook.incremental.status_history import merge_status_history
from stampbook.incremental.tenant_snapshot import refresh_tenant_snapshot
from stampbook.incremental.transactions import merge_transactions
from stampbook.sinks.tables import Table
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables
from tests.support import (
    HOT_KEY_OPTIONS,
    make_arrow_table,
    assert_frames_equal,
    parse_timestamp,
    day,
    to_spark_df,
    options,
    collect_sorted_rows,
    run_sql,
)


def get_random_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Return one of three batches, split by hash rather than by time so that most events arrive late."""
    return df.filter(F.pmod(F.xxhash64("event_id", "updated_date_time"), 3) == batch_id)


def inject_failure_before_write(monkeypatch, table_name: str) -> None:
    original_write = Table._write_files

    def failing_write(table, df, folder):
        if table.location.name == table_name:
            raise KeyboardInterrupt
        original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write_files", failing_write)


def test_merge_keeps_latest_transaction_version_regardless_of_batch_order(
    spark, tangled, warehouse
):
    transactions_df = tables.TRANSACTIONS.read(spark, tangled)
    for batch_id in (0, 1, 2, 0):
        table = merge_transactions(
            warehouse, get_random_batch(transactions_df, batch_id), batch_id
        )
    assert_frames_equal(
        table.read().select(*transactions_df.columns),
        run_sql(load_definition("purchases"), tangled),
    )


def test_replayed_batch_does_not_overwrite_correction(spark, warehouse):
    def make_version(updated_at: str, amount: Decimal | None) -> DataFrame:
        row = {
            "event_id": 1,
            "updated_date_time": parse_timestamp(updated_at),
            "spend_amount": amount,
        }
        return to_spark_df(spark, make_arrow_table(tables.TRANSACTIONS, [row, row]))

    original_df = make_version("2023-01-01", Decimal(5))
    correction_df = make_version("2023-02-01", None)
    for batch_id, batch_df in enumerate(
        [original_df, correction_df, original_df, correction_df, original_df.limit(0)],
        start=1,
    ):
        table = merge_transactions(warehouse, batch_df, batch_id)
    assert collect_sorted_rows(
        table.read(), "spend_amount", "first_batch", "last_batch"
    ) == [(None, 1, 2)]


def test_status_history_matches_full_load_after_interrupted_write(
    spark, tangled, warehouse, monkeypatch
):
    changes_df = tables.STATUS_CHANGES.read(spark, tangled)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        merge_status_history(warehouse, get_random_batch(changes_df, 0))
        inject_failure_before_write(patch, "card_status_history")
        merge_status_history(warehouse, get_random_batch(changes_df, 1))
    with options(spark, HOT_KEY_OPTIONS):
        for batch_id in (2, 1, 2):
            history = merge_status_history(
                warehouse, get_random_batch(changes_df, batch_id)
            )
    assert_frames_equal(
        history.read(),
        merge_status_history(Warehouse.scratch(spark), changes_df).read(),
    )


def test_late_event_splits_existing_status_interval(spark, warehouse):
    def make_batch(status_by_day: dict[int, int]) -> DataFrame:
        card_key = {"user_id": 1, "loyalty_card_id": 1}
        rows = [
            {
                **card_key,
                "event_id": n,
                "event_date_time": parse_timestamp(f"2023-01-0{n}"),
                "to_status_id": status,
            }
            for n, status in status_by_day.items()
        ]
        return to_spark_df(spark, make_arrow_table(tables.STATUS_CHANGES, rows))

    merge_status_history(warehouse, make_batch({1: 10, 2: 30, 3: 30, 5: 30}))
    history = merge_status_history(warehouse, make_batch({4: 710}))
    assert collect_sorted_rows(
        history.read(), "version", "status_id", "valid_to", "is_current", "events"
    ) == [
        (1, 10, parse_timestamp("2023-01-02"), False, 1),
        (2, 30, parse_timestamp("2023-01-04"), False, 2),
        (3, 710, parse_timestamp("2023-01-05"), False, 1),
        (4, 30, None, True, 1),
    ]


def test_tenant_snapshot_matches_mart_after_interrupted_write(
    spark, tangled, warehouse, monkeypatch
):
    events_df = tables.USER_EVENTS.read(spark, tangled)
    calendar_df = tables.CALENDAR.read(spark, tangled)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        refresh_tenant_snapshot(
            warehouse, get_random_batch(events_df, 0), 0, calendar_df
        )
        inject_failure_before_write(patch, "tenant_count_corrections")
        refresh_tenant_snapshot(
            warehouse, get_random_batch(events_df, 1), 1, calendar_df
        )
    for batch_id in (1, 2):
        snapshot_df = refresh_tenant_snapshot(
            warehouse, get_random_batch(events_df, batch_id), batch_id, calendar_df
        ).read()
    assert_frames_equal(
        snapshot_df.drop("last_changed_batch"),
        run_sql(load_definition("tenant_user_snapshot"), tangled),
    )
    replayed = refresh_tenant_snapshot(
        warehouse,
        get_random_batch(events_df, 1),
        9,
        calendar_df,
        Settings(day("2023-01-01")),
    )
    assert_frames_equal(replayed.read(), snapshot_df)


def test_snapshot_rows_are_inserted_updated_and_deleted(spark, warehouse):
    calendar_df = spark.createDataFrame(
        [(date(2023, 1, 1) + timedelta(days=n),) for n in range(9)], "date date"
    )

    def apply_batch(
        batch_id: int, as_of_day: int, *events: tuple[str, int, str]
    ) -> list[tuple]:
        common_fields = {"channel": "BANK_A", "event_type": "CREATED"}
        rows = [
            {
                **common_fields,
                "external_user_ref": user_ref,
                "event_date_time": parse_timestamp(f"2023-01-0{n}"),
                "brand": brand,
            }
            for user_ref, n, brand in events
        ]
        batch_df = to_spark_df(spark, make_arrow_table(tables.USER_EVENTS, rows))
        table = refresh_tenant_snapshot(
            warehouse,
            batch_df,
            batch_id,
            calendar_df,
            Settings(date(2023, 1, as_of_day)),
        )
        return [
            (row_date.day, brand, registered, last_batch)
            for row_date, brand, registered, _, last_batch in collect_sorted_rows(
                table.read()
            )
        ]

    first_day_rows = [(1, "A", 1, 1), (1, "B", 1, 1)]
    assert apply_batch(1, 2, ("p1", 1, "A"), ("p2", 1, "B")) == [
        *first_day_rows,
        (2, "A", 1, 1),
        (2, "B", 1, 1),
    ]
    assert apply_batch(2, 3, ("p2", 2, "A")) == [
        *first_day_rows,
        (2, "A", 2, 2),
        (3, "A", 2, 2),
    ]
