"""Use scan metrics to check that a small batch with one very late row reads only the affected days or keys."""

from collections.abc import Callable
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stampbook import jobs
from stampbook.incremental.loads import EventLog
from stampbook.incremental.status_history import merge_status_history
from stampbook.incremental.tenant_snapshot import refresh_tenant_snapshot
from stampbook.incremental.transactions import merge_transactions
from stampbook.sinks.layout import SLOT, Layout, build_slot_filter
from stampbook.sinks.tables import Table
from stampbook.sources import tables
from tests.support import (
    make_arrow_table,
    get_execution_count,
    to_spark_df,
    options,
    collect_sorted_rows,
    count_scanned_rows,
    get_scans_since,
)


def make_event(number: int, day: int, user: int) -> dict:
    """Build a row compatible with every event source."""
    event_time = datetime(2022, 1, 1, 13) + timedelta(days=day)
    return {
        **dict.fromkeys(["event_id", "api_id"], number),
        **dict.fromkeys(["event_date_time", "date_time"], event_time),
        **dict.fromkeys(["user_id", "loyalty_card_id"], user),
        **{
            "external_user_ref": f"person-{user}",
            "channel": "BANK_A",
            "brand": "A",
            "to_status_id": number % 3,
        },
    }


HISTORICAL_EVENTS = [
    make_event(n**3, day=n % 12 * 40, user=n // 3) for n in range(1200)
]
INCREMENTAL_EVENTS = [
    make_event(2 * 10**9, day=500, user=7),
    make_event(2, day=0, user=7),
]
# Parquet skips whole pages within a file, so this small table needs small pages to simulate pruning on a large one.
SMALL_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "10",
    "parquet.page.size.row.check.min": "10",
}


def make_source_table(source, events: list[dict]):
    event_type = "CREATED" if source is tables.USER_EVENTS else "REQUEST"
    return make_arrow_table(
        source, [{**row, "event_type": event_type} for row in events]
    )


def measure_max_scan_rows(warehouse, action: Callable[[], object]) -> int:
    initial_execution_count = get_execution_count(warehouse.spark)
    action()
    return max(
        row_count
        for description, row_count in get_scans_since(
            warehouse.spark, initial_execution_count
        )
        if warehouse.root in description
    )


def test_event_log_scans_only_affected_days_after_compaction(spark, warehouse):
    def make_daily_batch(day: int):
        event_time = F.expr(
            f"timestamp_ntz'2023-01-10 12:00:00' + make_dt_interval({day})"
        )
        return spark.range(
            day * 20_000, (day + 1) * 20_000, numPartitions=1
        ).withColumn("at", event_time)

    log = EventLog(
        Table(
            warehouse.location("logs", "log"), max_folders=3, layout=Layout.by_day("at")
        ),
        ["id"],
    )
    for day in range(7):
        log.add(make_daily_batch(day))
    batch = (
        make_daily_batch(0)
        .limit(1)
        .union(make_daily_batch(6).limit(1))
        .union(make_daily_batch(7).limit(1))
    )
    assert len(log.table.current().folders) <= 3
    assert count_scanned_rows(log.table.read_near(batch), "log") == 40_000
    assert collect_sorted_rows(log.after(log.add(batch) - 1), "id") == [(140_000,)]
    assert count_scanned_rows(log.after(7), "log") == 1


def test_skips_pruning_only_when_table_is_smaller_than_batch(spark, warehouse):
    table = warehouse.table("logs", "ids", Layout.by_key("id"))
    table.append(spark.range(1000))
    assert collect_sorted_rows(
        table.read_near(spark.range(7, 8), whole_if_smaller=True)
    ) == [(7,)]
    initial_execution_count = get_execution_count(spark)
    unpruned_df = table.read_near(spark.range(10**6), whole_if_smaller=True)
    assert (
        get_execution_count(spark) == initial_execution_count
        and unpruned_df.count() == 1000
    )


def test_slot_filter_merges_excess_ranges_without_dropping_slots(spark):
    slots = [cluster * 4000 + 2 * n for cluster in range(20) for n in range(50)]
    matched_slots = {
        slot
        for (slot,) in collect_sorted_rows(
            spark.range(100_000).toDF(SLOT).filter(build_slot_filter(slots))
        )
    }
    assert set(slots) <= matched_slots and len(matched_slots) < 2 * len(slots)


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_registrations",
        "stream_api_latency_windows",
        "stream_request_outcomes",
        "stream_user_sessions",
        "stream_transactions_enriched",
    ],
)
def test_streaming_jobs_prune_scans(spark, warehouse, tmp_path, name):
    def write_batch_and_run(file_stem: str, events: list[dict]) -> None:
        for source in (*tables.EVENT_SOURCES, tables.API_CALLS, tables.CARDS):
            source_dir = tmp_path / "arriving" / f"{source.name}.parquet"
            source_dir.mkdir(parents=True, exist_ok=True)
            if events and source is not tables.CARDS:
                pq.write_table(
                    make_source_table(source, events),
                    source_dir / f"{file_stem}.parquet",
                )
        results.append(
            jobs.STREAMS[name](spark, str(tmp_path / "arriving"), warehouse=warehouse)
        )

    results = []
    write_batch_and_run("nothing", [])
    assert results[0].isEmpty()
    write_batch_and_run("history", HISTORICAL_EVENTS)
    assert (
        0
        < measure_max_scan_rows(
            warehouse, lambda: write_batch_and_run("load", INCREMENTAL_EVENTS)
        )
        < 0.3 * len(HISTORICAL_EVENTS)
    )


@pytest.mark.parametrize(
    "source",
    [tables.TRANSACTIONS, tables.STATUS_CHANGES, tables.USER_EVENTS],
    ids=lambda source: source.name,
)
def test_incremental_merges_prune_scans(spark, warehouse, source):
    def merge_batch(events: list[dict]) -> Table:
        batch = to_spark_df(spark, make_source_table(source, events))
        if source is tables.STATUS_CHANGES:
            return merge_status_history(warehouse, batch)
        if source is tables.TRANSACTIONS:
            return merge_transactions(warehouse, batch, 1)
        return refresh_tenant_snapshot(
            warehouse, batch, 1, spark.sql("SELECT date'2024-01-01' AS date")
        )

    with options(spark, SMALL_PARQUET_PAGE_OPTIONS):
        merge_batch(HISTORICAL_EVENTS)
    assert (
        0
        < measure_max_scan_rows(
            warehouse, lambda: merge_batch([*INCREMENTAL_EVENTS, HISTORICAL_EVENTS[1]])
        )
        < 0.3 * len(HISTORICAL_EVENTS)
    )
