"""Test the persisted output of the data quality, export and erasure jobs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stampbook.analytics.accounts import linked_accounts
from stampbook.definitions import load_definition
from stampbook.learning.unusual import unusual_transaction_scores
from stampbook.models.staging import staged_transactions
from stampbook.models.tenant_journeys import tenant_card_journeys
from stampbook.operators.rows import get_latest_versions
from stampbook.plans.project import MARTS
from stampbook.privacy.erasure import deleted_user_erasure, find_deleted_users
from stampbook.privacy.export import tenant_masked_export
from stampbook.quality.comparison import compare_marts
from stampbook.quality.data_tests import source_tests
from stampbook.quality.ownership import check_owners
from stampbook.quality.quarantine import unknown_user_quarantine
from stampbook.sources import tables
from tests.support import (
    HOT_KEY_OPTIONS,
    assert_frames_equal,
    parse_timestamp,
    options,
    collect_sorted_rows,
    run_sql,
    write_sources,
)


def test_source_tests_keep_run_history_and_include_passing_tests(
    spark, tangled, empty, warehouse
):
    assert (False,) in collect_sorted_rows(
        source_tests(spark, tangled, warehouse), "passed"
    )
    assert (
        collect_sorted_rows(source_tests(spark, empty, warehouse), "failures", "passed")
        == [(0, True)] * 22
    )
    runs = (
        warehouse.table("monitoring", "source_tests").read().groupBy("run_id").count()
    )
    assert collect_sorted_rows(runs, "count") == [(22,), (22,)]


def test_union_of_staged_and_quarantined_rows_equals_source_after_rerun(
    spark, small, tangled, warehouse
):
    for source_dir in (small, tangled):
        unknown_user_quarantine(spark, source_dir, warehouse)
    quarantined_df = (
        warehouse.table("quarantine", "fact_transaction").read().drop("reason")
    )
    assert_frames_equal(
        staged_transactions(spark, tangled).union(quarantined_df),
        tables.TRANSACTIONS.read(spark, tangled),
    )


def test_compare_marts_counts_duplicates_and_nulls_and_reports_schema_changes(
    spark, warehouse
):
    prod = replace(warehouse, environment="prod")
    changed_mart, unchanged_mart, retyped_mart = marts = MARTS[:3]
    baseline_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "b"), (3, "c")], "id int, name string"
    )
    changed_df = spark.createDataFrame(
        [(1, None), (2, "b"), (2, "b"), (2, "b"), (3, "C")], "id int, name string"
    )
    for mart, df in zip(
        marts,
        [
            changed_df,
            baseline_df.select("name", "id"),
            baseline_df.selectExpr("id", "0 AS name"),
        ],
    ):
        prod.table(mart.schema, mart.table).replace(baseline_df)
        warehouse.table(mart.schema, mart.table).replace(df)
    assert {
        name: tuple(comparison)
        for name, *comparison in collect_sorted_rows(
            compare_marts(prod, warehouse, marts)
        )
    } == {
        changed_mart.name: (2, 2, 3, None, False),
        unchanged_mart.name: (4, 0, 0, None, True),
        retyped_mart.name: (4, 0, 0, "name", False),
    }


@pytest.mark.parametrize("short_history", [0, 2, 1000])
def test_both_owner_lookup_strategies_match_reference_sql(
    spark, tangled, short_history
):
    purchases = get_latest_versions(tables.TRANSACTIONS.read(spark, tangled))
    result = check_owners(
        purchases, tables.OWNERSHIP.read(spark, tangled), short_history
    )
    assert_frames_equal(
        result, run_sql(load_definition("transaction_owner_check"), tangled)
    )


def test_export_is_overwritten_on_rerun_and_masks_member_ids(
    spark, tangled, empty, warehouse
):
    months = {
        month
        for (month,) in collect_sorted_rows(
            tenant_masked_export(spark, tangled, warehouse=warehouse), "export_month"
        )
    }
    files = list(Path(warehouse.root).rglob("*.csv"))
    assert {path.parent.name for path in files} == {
        f"export_month={month}" for month in months
    }
    for text in (path.read_text(encoding="utf-8") for path in files):
        assert text.startswith(
            "event_id,event_date_time,member_token,provider_slug,loyalty_plan_name,spend_amount,spend_currency\n"
        )
        assert "member-" not in text and "salt" not in text
    tenant_masked_export(spark, tangled, warehouse=warehouse)
    export_dir = Path(warehouse.location("exports", "tenant_transactions").path)
    assert sorted(path.parent for path in export_dir.parent.rglob("*.csv")) == sorted(
        path.parent for path in files
    )
    assert {path.parent.parent for path in files} == {export_dir} and len(
        warehouse.unused_folders()
    ) == 1
    assert tenant_masked_export(spark, empty, warehouse=warehouse).isEmpty()
    assert not list(export_dir.rglob("*.csv"))


def test_erasure_excludes_deleted_users_from_all_files_and_is_idempotent(
    spark, tangled, warehouse
):
    first_result = deleted_user_erasure(spark, tangled, warehouse).toArrow()
    deleted_users = find_deleted_users(tables.USER_EVENTS.read(spark, tangled))
    assert not deleted_users.isEmpty()
    for path in Path(warehouse.root).rglob("*.parquet"):
        assert set(collect_sorted_rows(pq.read_table(path), "user_id")).isdisjoint(
            collect_sorted_rows(deleted_users)
        )

    assert_frames_equal(deleted_user_erasure(spark, tangled, warehouse), first_result)
    assert warehouse.table("retained", "transactions").current().number == 3


def test_erasure_rerun_adds_new_rows_without_restoring_erased_data(
    spark, warehouse, tmp_path
):
    def make_event(month: int, event_type: str | None = None) -> dict:
        return {
            "user_id": 1,
            "event_type": event_type,
            "event_date_time": parse_timestamp(f"2023-0{month}-01"),
        }

    deleted_event = make_event(2, "DELETED")
    recreated_event = make_event(3, "CREATED")
    initial_dir = write_sources(
        tmp_path / "before", fact_user=[deleted_event], fact_transaction=[make_event(1)]
    )
    updated_dir = write_sources(
        tmp_path / "after",
        fact_user=[deleted_event, recreated_event],
        fact_transaction=[make_event(1), make_event(4)],
    )
    deleted_user_erasure(spark, initial_dir, warehouse)
    retained = deleted_user_erasure(spark, updated_dir, warehouse)
    assert collect_sorted_rows(retained, "event_id", "user_id", "erased") == [
        (1, None, True),
        (2, 1, False),
    ]


def test_erasure_rerun_logs_folders_still_containing_deleted_user(
    spark, warehouse, tmp_path, caplog
):
    purchase = {"user_id": 1, "event_date_time": parse_timestamp("2023-01-01")}
    for name, events in {
        "before": [],
        "after": [{**purchase, "event_type": "DELETED"}],
    }.items():
        source_dir = write_sources(
            tmp_path / name, fact_user=events, fact_transaction=[purchase]
        )
        deleted_user_erasure(spark, source_dir, warehouse)
    files = Path(warehouse.root).rglob("*.parquet")
    (stale_folder,) = {
        path.parent.name
        for path in files
        if (1,) in collect_sorted_rows(pq.read_table(path), "user_id")
    }
    assert [folder.name for folder in warehouse.unused_folders()] == [
        stale_folder
    ] and stale_folder in caplog.text


@pytest.mark.parametrize(
    "job", [unusual_transaction_scores, linked_accounts, tenant_card_journeys]
)
def test_job_keeps_only_checkpoint_files_used_by_result(spark, tangled, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    with options(spark, HOT_KEY_OPTIONS):
        result = job(spark, tangled)
    assert {
        f"file://{path}"
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    } == set(result.inputFiles())
