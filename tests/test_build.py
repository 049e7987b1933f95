"""Tests for warehouse builds: mart selection, environments, failures and restarts."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stampbook import jobs
from stampbook.cli import main
from stampbook.models import staging
from stampbook.models.users import USER_DAILY_REGISTRATIONS, user_daily_registrations
from stampbook.plans.build import BuildError, build_marts
from stampbook.plans.model import Mart
from stampbook.plans.project import (
    MARTS,
    VIEWS,
    list_published_marts,
    rebuild_selected,
    select_marts,
    warehouse_build,
)
from stampbook.sinks.tables import MissingTableError
from stampbook.sinks.warehouse import Warehouse
from tests.support import day, collect_sorted_rows


class SmallProject:
    """A project with parent, child and independent marts. Set ``broken`` to make the parent fail at write time."""

    def __init__(self):
        self.broken = False
        self.parent = Mart(
            "parent",
            self.build_parent,
            (staging.STATUSES,),
            schema="trial",
            table="parent",
        )
        self.child = Mart(
            "child", lambda df: df, (self.parent,), schema="trial", table="child"
        )
        self.other = Mart(
            "other", lambda df: df, (staging.STATUSES,), schema="trial", table="other"
        )
        self.marts = [self.child, self.parent, self.other]

    def build_parent(self, statuses_df):
        return (
            statuses_df.filter(F.assert_true(F.col("code") < 0).isNull())
            if self.broken
            else statuses_df
        )

    def commits(self, warehouse: Warehouse) -> dict[str, int]:
        tables = {
            mart.name: warehouse.table(mart.schema, mart.table) for mart in self.marts
        }
        return {
            name: table.current().number
            for name, table in tables.items()
            if table.exists()
        }


def test_mart_names_and_tables_are_unique():
    assert (
        len({(mart.schema, mart.table) for mart in MARTS})
        == len({mart.name for mart in MARTS})
        == 22
    )
    assert len(select_marts("tenant")) == 6


def test_every_job_and_mart_is_documented():
    docs_dir = Path(__file__).parents[1] / "docs"
    jobs_doc, marts_doc = (
        (docs_dir / name).read_text(encoding="utf-8")
        for name in ("jobs.md", "marts.md")
    )
    mart_names = [mart.name for mart in MARTS]
    assert [
        name
        for name in (*jobs.REPORTS, *jobs.MAINTENANCE_JOBS, *jobs.STREAMS, *mart_names)
        if f"`{name}`" not in jobs_doc
    ] == []
    assert [name for name in mart_names if f"`{name}`" not in marts_doc] == []


def test_failed_mart_keeps_existing_table_and_skips_downstream_marts(small, warehouse):
    project = SmallProject()
    build_marts(project.marts, small, warehouse)
    project.broken = True
    with pytest.raises(BuildError) as exc_info:
        build_marts(project.marts, small, warehouse)
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["parent"],
        ["child"],
    )
    assert project.commits(warehouse) == {"parent": 1, "child": 1, "other": 2}
    assert warehouse.table("trial", "parent").read().count() == 15


def test_restart_builds_only_missing_marts(spark, small, warehouse):
    project = SmallProject()
    project.broken = True
    with pytest.raises(BuildError):
        build_marts(project.marts, small, warehouse, build_id="monday")
    assert project.commits(warehouse) == {"other": 1}

    project = SmallProject()
    warehouse = Warehouse(spark, warehouse.root)
    assert build_marts(project.marts, small, warehouse, build_id="monday") == [
        project.child,
        project.parent,
    ]
    summary_df = list_published_marts(warehouse, project.marts)
    assert collect_sorted_rows(
        summary_df, "model", "published_in_run", "row_count"
    ) == [
        ("child", 2, 15),
        ("other", 1, 15),
        ("parent", 2, 15),
    ]
    assert build_marts(project.marts, small, warehouse, build_id="monday") == []
    assert (
        build_marts(project.marts, small, warehouse, build_id="tuesday")
        == project.marts
    )


def test_list_published_marts_uses_one_shuffle_and_handles_empty_tables_and_null_dates(
    spark, warehouse, capsys
):
    min_date = day("2023-01-05")
    max_date = day("2023-03-01")
    dates_by_table = {
        "repeats": [max_date, min_date, min_date, None],
        "empty": [],
        "undated": [None],
    }
    for name, dates in dates_by_table.items():
        warehouse.table("trial", name).replace(
            spark.createDataFrame([(value,) for value in dates], "date date")
        )
    summary_df = list_published_marts(
        warehouse,
        [
            Mart(name, None, (), schema="trial", table=name)
            for name in (*dates_by_table, "unbuilt")
        ],
    )
    summary_df.explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )
    assert [tuple(row) for row in summary_df.collect()] == [
        ("repeats", "trial", "repeats", 1, 4, min_date, max_date),
        ("empty", "trial", "empty", 1, 0, None, None),
        ("undated", "trial", "undated", 1, 1, None, None),
    ]


def test_rebuild_selected_leaves_other_tables_unchanged(spark, small, warehouse):
    user_daily_registrations(spark, small, warehouse=warehouse)
    with pytest.raises(BuildError) as exc_info:
        rebuild_selected("voucher_masked", small, warehouse, include_ancestors=False)
    assert isinstance(exc_info.value.failed["voucher_masked"], MissingTableError)

    for include_ancestors in (True, False):
        summary_df = rebuild_selected(
            "voucher_masked", small, warehouse, include_ancestors=include_ancestors
        )
        assert dict(collect_sorted_rows(summary_df, "model", "rebuilt")) == {
            "user_daily_registrations": False,
            "voucher_attribution": include_ancestors,
            "voucher_masked": True,
        }
    assert warehouse.table("dashboards_non_anon", "voucher").current().number == 1
    assert warehouse.table("dashboards_anon", "user_status").current().number == 1


def test_unknown_selector_or_skipped_transformations_write_nothing(
    spark, small, warehouse
):
    with pytest.raises(ValueError, match="no mart or schema is named 'lc_nothing'"):
        rebuild_selected("lc_nothing", small, warehouse)
    assert warehouse_build(
        spark, small, warehouse=warehouse, run_transformations=False
    ).isEmpty()
    assert not Path(warehouse.root).exists()
    assert all(spark.catalog.tableExists(view.name) for view in VIEWS)
    assert spark.sql("SELECT * FROM stg_user WHERE event_type IS NULL").isEmpty()


def test_empty_sources_produce_empty_tables(spark, empty):
    assert (
        collect_sorted_rows(warehouse_build(spark, empty), "row_count") == [(0,)] * 22
    )


def test_environments_are_isolated_in_storage_and_catalog(
    spark, small, empty, warehouse
):
    dev = replace(warehouse, use_catalog=True)
    prod = replace(dev, environment="prod")
    for source_dir, target in [(small, dev), (small, prod), (empty, dev)]:
        build_marts([USER_DAILY_REGISTRATIONS], source_dir, target)
    assert spark.table("dev_dashboards_anon.user_status").isEmpty()
    assert collect_sorted_rows(
        spark.table("prod_dashboards_anon.user_status")
    ) == collect_sorted_rows(user_daily_registrations(spark, small))
    with pytest.raises(ValueError, match="staging"):
        replace(warehouse, environment="staging")


def test_cli_commands_end_to_end(small, warehouse, capsys):
    def run_cli(*args: str) -> int:
        return main(
            [
                *args,
                "--sources",
                small,
                "--warehouse",
                warehouse.root,
                "--today",
                "2023-06-30",
            ]
        )

    assert run_cli("rebuild", "tenant_user_snapshot") == 0
    assert "2023-06-30" in capsys.readouterr().out
    assert (
        run_cli(
            "rebuild",
            "tenant_user_snapshot",
            "--environment",
            "prod",
            "--tenant-channel",
            "BANK_C",
        )
        == 0
    )
    capsys.readouterr()
    assert run_cli("compare", "tenant_user_snapshot") == 0
    assert "false" in capsys.readouterr().out
    assert (
        run_cli(
            "sql",
            "SELECT max(year_quarter) FROM tenant_user_snapshot JOIN stg_dim_date USING (date)",
        )
        == 0
    )
    assert "2023-Q2" in capsys.readouterr().out
    (original_data_dir,) = warehouse.location("tenant", "user_snapshot").glob("data-*")
    assert run_cli("rebuild", "tenant_user_snapshot") == 0
    capsys.readouterr()
    assert run_cli("unused") == 0
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        original_data_dir.name
    ]
    assert run_cli("test", "sources") == 1
    assert run_cli("report", "top_spenders") == 0
    assert run_cli("run", "volume_anomalies") == 0
    assert (
        run_cli("load", "transactions", "--batch", "1", "--before", "2023-01-01") == 0
    )
    assert run_cli("stream", "stream_daily_registrations") == 0
    assert {
        str(path.relative_to(warehouse.root))
        for path in Path(warehouse.root).glob("*/*/*")
    } == {
        "dev/tenant/user_snapshot",
        "prod/tenant/user_snapshot",
        "dev/monitoring/source_tests",
        "dev/reports/top_spenders",
        "dev/monitoring/volume_anomalies",
        "dev/incremental/transactions",
        "dev/live/daily_registrations",
    }


def test_cli_commands_for_late_arriving_data(empty, warehouse, capsys):
    path_args = ["--sources", empty, "--warehouse", warehouse.root]
    assert (
        main(["backfill", "user_daily_registrations", "--first", "2023-11", *path_args])
        == 0
    )
    assert main(["load", "staging", "--batch", "1", *path_args]) == 0
    assert main(["views", *path_args]) == 0
    assert "lc_links_create_delete" in capsys.readouterr().out
