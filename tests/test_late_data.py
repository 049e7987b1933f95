"""Test late-arriving data handling: monthly backfills, views over the sources, and rows held for unknown users."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stampbook import Settings
from stampbook.definitions import load_definition
from stampbook.incremental.late_users import (
    USER_DEPENDENT_SOURCES,
    stage_load,
    staging_status,
)
from stampbook.models.finance import TRANSACTIONS_ENRICHED
from stampbook.plans.backfill import backfill_marts
from stampbook.plans.build import BuildError, build_marts
from stampbook.plans.views import open_views, publish_views, read_view
from stampbook.sinks.monthly import MonthRange
from stampbook.sinks.tables import MissingTableError, Table
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables
from tests.support import (
    HOT_KEY_OPTIONS,
    make_arrow_table,
    assert_frames_equal,
    parse_timestamp,
    day,
    get_execution_count,
    to_spark_df,
    options,
    get_plans_since,
    collect_sorted_rows,
    run_sql,
    get_scans_since,
    write_sources,
)

SIGNUP_EVENT = {
    "user_id": 1,
    "event_type": "CREATED",
    "event_date_time": parse_timestamp("2023-01-01"),
    "channel": "BANK_C",
    "brand": "A",
}


def write_purchase_sources(folder: Path, amount_by_date: dict[str, int | None]) -> str:
    rows = [
        {
            "user_id": 1,
            "event_date_time": parse_timestamp(event_date),
            "spend_amount": amount,
        }
        for event_date, amount in amount_by_date.items()
    ]
    return write_sources(folder, fact_user=[SIGNUP_EVENT], fact_transaction=rows)


def test_backfill_overwrites_only_requested_months(spark, warehouse, tmp_path):
    warehouse, marts = replace(warehouse, use_catalog=True), [TRANSACTIONS_ENRICHED]
    initial_dir = write_purchase_sources(
        tmp_path / "early",
        {"2023-01-31": 1, "2023-02-01": 2, "2023-03-05": 4, "2023-05-01": 8},
    )
    late_dir = write_purchase_sources(
        tmp_path / "late",
        {"2023-01-30": 16, "2023-02-01": 2, "2023-02-28": 32, "2023-04-30": None},
    )
    build_marts(marts, initial_dir, warehouse)
    table = warehouse.monthly_table("dashboards_anon", "transactions")
    january = MonthRange(last=day("2023-01-01"))
    (january_file,) = table.read_months(january).inputFiles()

    backfill_range = MonthRange(day("2023-02-15"), day("2023-04-01"))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            backfill_marts(marts, backfill_range, late_dir, warehouse)
        )
    ] == [
        (day("2023-01-01"), 1, 1, 1, Decimal(1)),
        (day("2023-02-01"), 2, 2, 2, Decimal(34)),
        (day("2023-04-01"), 2, 1, 1, Decimal(0)),
        (day("2023-05-01"), 1, 1, 1, Decimal(8)),
    ]
    assert (
        table.read_months(january).inputFiles() == [january_file]
        and len(table.read().inputFiles()) == 4
    )
    assert_frames_equal(spark.table("dev_dashboards_anon.transactions"), table.read())

    expected = table.read().toArrow()
    failing_check = F.assert_true(F.col("spend_amount") < 30).isNull()
    failing_mart = replace(
        marts[0], build=lambda *dfs: marts[0].build(*dfs).filter(failing_check)
    )
    with pytest.raises(BuildError):
        backfill_marts([failing_mart], backfill_range, late_dir, warehouse)
    assert_frames_equal(table.read(), expected)
    backfill_marts(marts, backfill_range, late_dir, warehouse)
    assert_frames_equal(table.read(), expected)


def test_views_reflect_new_data_across_sessions_and_can_be_replaced(
    spark, warehouse, tmp_path, empty
):
    source_dir = tmp_path / "sources"
    for path in Path(empty).glob("*.parquet"):
        (source_dir / path.name).mkdir(parents=True)
    reader_warehouse = Warehouse(spark.newSession(), warehouse.root)
    with pytest.raises(MissingTableError):
        open_views(reader_warehouse)
    publish_views(str(source_dir), warehouse)
    assert read_view(reader_warehouse, "dashboards_staging", "fact_user").isEmpty()

    pq.write_table(
        make_arrow_table(tables.USER_EVENTS, [SIGNUP_EVENT, {"user_id": 2}]),
        source_dir / "fact_user.parquet/new.parquet",
    )
    assert len(open_views(reader_warehouse)) == 17
    assert collect_sorted_rows(
        read_view(reader_warehouse, "dashboards_transformation", "user_brands")
    ) == [(1, "A")]
    assert read_view(
        reader_warehouse, "dashboards_transformation", "tenant_user_events"
    ).isEmpty()
    publish_views(str(source_dir), warehouse, Settings(tenant_channel="BANK_C"))
    assert (
        read_view(
            reader_warehouse, "dashboards_transformation", "tenant_user_events"
        ).count()
        == 1
    )
    assert not list(Path(warehouse.root).rglob("*.parquet"))


@pytest.mark.parametrize(("settings", "lanes"), [({}, 1), (HOT_KEY_OPTIONS, 2)])
def test_timeline_computes_members_once_with_nulls_and_duplicates(
    spark, warehouse, tangled, settings, lanes
):
    publish_views(tangled, warehouse)
    with options(spark, settings):
        timeline_df = read_view(
            warehouse, "dashboards_transformation", "user_event_timeline"
        )
        executions_before = get_execution_count(spark)
        assert_frames_equal(
            timeline_df, run_sql(load_definition("user_event_timeline"), tangled)
        )
    # Expect one scan for members, one for card changes, and one for registrations per branch (regular or hot-key).
    assert (
        sum(
            f"/{tables.CARD_ADDS.name}." in scan
            for scan, _ in get_scans_since(spark, executions_before)
        )
        == 2 + lanes
    )


def test_rows_are_held_until_user_arrives_across_failures_and_replays(
    spark, warehouse, monkeypatch
):
    def load_batch(
        batch_id: int, user_ids: list[int], buyer_ids: list[int | None]
    ) -> None:
        rows_by_source = {source: [] for source in USER_DEPENDENT_SOURCES}
        rows_by_source[tables.USER_EVENTS] = [
            {"user_id": 3},
            *({"user_id": user, "event_type": "REFRESH"} for user in user_ids),
        ]
        rows_by_source[tables.TRANSACTIONS] = [
            {"user_id": user, "event_id": 1} for user in buyer_ids
        ]
        stage_load(
            warehouse,
            {
                source: to_spark_df(spark, make_arrow_table(source, rows))
                for source, rows in rows_by_source.items()
            },
            batch_id,
        )

    def fail_on_held_transactions_write(table, df, folder):
        if table.location.path.endswith("held/fact_transaction"):
            raise KeyboardInterrupt
        original_write(table, df, folder)

    original_write = Table._write_files
    load_batch(1, user_ids=[1], buyer_ids=[1, 2, 2, 3, None])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write_files", fail_on_held_transactions_write)
        load_batch(2, user_ids=[1, 2], buyer_ids=[2, 3])
    with pytest.raises(ValueError, match="load 2 is due"):
        load_batch(3, user_ids=[], buyer_ids=[])
    for _ in range(2):
        load_batch(2, user_ids=[1, 2], buyer_ids=[2, 3])
    load_batch(3, user_ids=[2], buyer_ids=[1])
    assert collect_sorted_rows(
        staging_status(warehouse), "user_id", "arrived_batch", "staged_batch"
    ) == [
        *[(1, 1, 1), (1, 3, 3)],
        *[(2, 1, 2), (2, 1, 2), (2, 2, 2)],
        *[(3, 1, None), (3, 2, None), (None, 1, None)],
    ]


def test_batch_with_nulls_and_duplicates_is_scanned_once_and_split_without_sort(
    spark, warehouse, tmp_path
):
    def load_batch(
        batch_id: int, user_ids: list[int | None], buyer_ids: list[int | None]
    ) -> None:
        visits = [
            {"user_id": user, "event_type": "REFRESH"} for user in user_ids
        ] * 5000
        purchases = [{"user_id": user, "event_id": 1} for user in buyer_ids]
        source_dir = write_sources(
            tmp_path / f"load{batch_id}", fact_user=visits, fact_transaction=purchases
        )
        stage_load(
            warehouse,
            {
                source: source.read(spark, source_dir)
                for source in (tables.USER_EVENTS, *USER_DEPENDENT_SOURCES)
            },
            batch_id,
        )

    load_batch(1, user_ids=[1, None], buyer_ids=[2, 2, 3, None])
    executions_before = get_execution_count(spark)
    load_batch(2, user_ids=[1, 2, None], buyer_ids=[1, 1, 2, 3, None, None])
    scans = [
        description for description, _ in get_scans_since(spark, executions_before)
    ]
    assert [
        sum(f"/{source.name}." in scan for scan in scans)
        for source in tables.EVENT_SOURCES
    ] == [1, 1, 1, 0, 1]
    (split_plan,) = [
        plan
        for plan in get_plans_since(spark, executions_before)
        if "/fact_transaction.parquet]" in plan
    ]
    assert "Sort" not in split_plan
    assert collect_sorted_rows(
        staging_status(warehouse), "user_id", "arrived_batch", "staged_batch"
    ) == [
        *[(1, 2, 2), (1, 2, 2)],
        *[(2, 1, 2), (2, 1, 2), (2, 2, 2)],
        *[
            (3, 1, None),
            (3, 2, None),
            (None, 1, None),
            (None, 2, None),
            (None, 2, None),
        ],
    ]
    columns = [*make_arrow_table(tables.TRANSACTIONS, []).column_names, "arrived_batch"]
    staged_df, held_df = (
        warehouse.table(schema, "fact_transaction").read()
        for schema in ("staged", "held")
    )
    assert (staged_df.columns, staged_df.count(), held_df.columns, held_df.count()) == (
        [*columns, "staged_batch"],
        5,
        columns,
        5,
    )
    assert warehouse.unused_folders() == []
