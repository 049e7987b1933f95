"""Command-line interface: ``python -m stampbook <command> --sources DIR --warehouse DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from stampbook import jobs
from stampbook.incremental.late_users import (
    USER_DEPENDENT_SOURCES,
    stage_load,
    staging_status,
)
from stampbook.incremental.loads import filter_load_window
from stampbook.incremental.status_history import merge_status_history
from stampbook.incremental.tenant_snapshot import refresh_tenant_snapshot
from stampbook.incremental.transactions import merge_transactions
from stampbook.plans.backfill import backfill_marts
from stampbook.plans.project import (
    MARTS,
    rebuild_selected,
    register_marts,
    register_views,
    select_marts,
    warehouse_build,
)
from stampbook.plans.views import describe_views, open_views, publish_views
from stampbook.quality.comparison import compare_marts
from stampbook.quality.data_tests import check_marts, source_tests
from stampbook.session import get_session
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.monthly import MonthRange
from stampbook.sinks.warehouse import ENVIRONMENTS, Warehouse
from stampbook.sinks.work import temporary_intermediates
from stampbook.sources import tables
from stampbook.sources.reading import Source

Command = Callable[[argparse.Namespace, Warehouse, Settings], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. The exit status is 1 if ``test`` found failures."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stampbook").setLevel(logging.INFO)
    warehouse = Warehouse(
        get_session(), args.warehouse, args.environment, args.use_catalog
    )
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    result = args.command(args, warehouse, settings)
    if result is not None:
        result.show(args.show, truncate=False)
    return int(args.command is _test and not result.filter("NOT passed").isEmpty())


def _build(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Validate the sources and publish every mart."""
    options = {
        "run_transformations": not args.skip_transformations,
        "build_id": args.build_id,
    }
    return warehouse_build(
        warehouse.spark, args.sources, settings, warehouse, **options
    )


def _rebuild(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Publish one mart, or all marts in one schema."""
    options = {"include_ancestors": args.ancestors, "build_id": args.build_id}
    return rebuild_selected(args.name, args.sources, warehouse, settings, **options)


def _backfill(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Backfill a range of months in marts with a date column, leaving other months unchanged."""
    marts = list(
        dict.fromkeys(mart for name in args.names for mart in select_marts(name))
    )
    return backfill_marts(
        marts, MonthRange(args.first, args.last), args.sources, warehouse, settings
    )


def _views(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Publish the staging and transformation models as views that later sessions can open."""
    publish_views(args.sources, warehouse, settings)
    return describe_views(open_views(warehouse))


def _test(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Run data quality tests on the sources or the published marts."""
    if args.subject == "marts":
        return check_marts(warehouse)
    return source_tests(warehouse.spark, args.sources, warehouse)


def _compare(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Count the rows that differ between the published marts and a baseline environment."""
    marts = select_marts(args.name) if args.name else MARTS
    return compare_marts(
        replace(warehouse, environment=args.baseline), warehouse, marts
    )


def _sql(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Query the staged sources, the views and the published marts by their model names."""
    register_views(warehouse.spark, args.sources, settings)
    register_marts(warehouse)
    return warehouse.spark.sql(args.statement)


def _unused(args: argparse.Namespace, warehouse: Warehouse, settings: Settings) -> None:
    """List folders that no table references, without deleting them. They are safe to delete while no job is running."""
    for folder in warehouse.unused_folders():
        print(folder.path)


def _load(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Merge the rows in a load window into an incremental table."""

    def read_batch(
        source: Source, load_time_column: str = "inserted_date_time"
    ) -> DataFrame:
        return filter_load_window(
            source.read(warehouse.spark, args.sources),
            load_time_column,
            args.since,
            args.before,
        )

    if args.table == "transactions":
        return merge_transactions(
            warehouse, read_batch(tables.TRANSACTIONS, "updated_date_time"), args.batch
        ).read()
    if args.table == "staging":
        stage_load(
            warehouse,
            {
                source: read_batch(source)
                for source in (tables.USER_EVENTS, *USER_DEPENDENT_SOURCES)
            },
            args.batch,
        )
        return staging_status(warehouse)
    if args.table == "status-history":
        return merge_status_history(warehouse, read_batch(tables.STATUS_CHANGES)).read()
    calendar = tables.CALENDAR.read(warehouse.spark, args.sources)
    return refresh_tenant_snapshot(
        warehouse, read_batch(tables.USER_EVENTS), args.batch, calendar, settings
    ).read()


def _report(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Run a report or model and write its result to the reports schema."""
    table = warehouse.table("reports", args.name)
    with temporary_intermediates(warehouse.spark):
        table.replace(
            _run_job(jobs.REPORTS[args.name], args.sources, warehouse, settings)
        )
    return table.read()


def _run(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Run a monitoring, quarantine, export, erasure or summary job."""
    return _run_job(
        jobs.MAINTENANCE_JOBS[args.name],
        args.sources,
        warehouse,
        settings,
        warehouse=warehouse,
    )


def _stream(
    args: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Update a streaming table, resuming where its last run stopped."""
    options = {
        "warehouse": warehouse,
        "every": args.every,
        "files_per_batch": args.files_per_batch,
    }
    return _run_job(
        jobs.STREAMS[args.name], args.sources, warehouse, settings, **options
    )


def _run_job(
    job: jobs.Job,
    source_dir: str,
    warehouse: Warehouse,
    settings: Settings,
    /,
    **options,
) -> DataFrame:
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = settings
    return job(warehouse.spark, source_dir, **options)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_common_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--sources", required=True, help="folder that holds the source tables"
    )
    common.add_argument(
        "--warehouse", required=True, help="folder under which tables are published"
    )
    common.add_argument("--environment", choices=ENVIRONMENTS, default="dev")
    common.add_argument(
        "--use-catalog",
        action="store_true",
        help="also expose marts in Spark's catalog",
    )
    common.add_argument(
        "--show", type=int, default=30, help="number of result rows to print"
    )

    add_setting = common.add_argument_group("business settings").add_argument
    add_setting(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="last day to report on",
    )
    add_setting(
        "--tenant-channel",
        default=DEFAULTS.tenant_channel,
        help="channel that the tenant marts describe",
    )
    add_setting(
        "--tenant-api-channel",
        default=DEFAULTS.tenant_api_channel,
        help="the tenant's name in the API log",
    )
    add_setting(
        "--masked-channel",
        default=DEFAULTS.masked_channel,
        help="channel that anonymised vouchers hide",
    )
    add_setting(
        "--trial-plans",
        nargs="*",
        default=DEFAULTS.trial_plans,
        help="plans left out of the attempt funnel",
    )
    add_setting(
        "--inactivity-days",
        type=int,
        default=DEFAULTS.inactivity_days,
        help="days until a quiet user lapses",
    )
    add_setting(
        "--currency", default=DEFAULTS.currency, help="currency of spend reports"
    )
    add_setting(
        "--slow-call-ms",
        type=int,
        default=DEFAULTS.slow_call_ms,
        help="longest API call that is not slow",
    )
    return common


def _build_parser() -> argparse.ArgumentParser:
    common = _build_common_parser()
    parser = argparse.ArgumentParser(
        prog="stampbook", description="Loyalty-programme analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, choices: Mapping[str, jobs.Job] | None = None
    ) -> argparse.ArgumentParser:
        job_listing = "\n".join(
            f"{job_name}\n    {job.__doc__.splitlines()[0]}"
            for job_name, job in (choices or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=command.__doc__,
            description=command.__doc__,
            epilog=job_listing,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="one of the jobs below"
            )
        return subparser

    build = add_command("build", _build)
    rebuild = add_command("rebuild", _rebuild)
    build.add_argument(
        "--skip-transformations", action="store_true", help="only check the sources"
    )
    rebuild.add_argument("name", help="a mart or a schema")
    rebuild.add_argument(
        "--ancestors", action="store_true", help="first rebuild the marts that it reads"
    )
    for restartable in (build, rebuild):
        restartable.add_argument(
            "--build-id", help="repeat the id to finish a build that was interrupted"
        )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "names", nargs="+", metavar="name", help="a mart with a date column"
    )
    backfill.add_argument(
        "--first",
        type=_parse_month,
        required=True,
        help="first month to rebuild, such as 2023-11",
    )
    backfill.add_argument(
        "--last",
        type=_parse_month,
        default=date.max,
        help="last month to rebuild; all later if left out",
    )

    compare = add_command("compare", _compare)
    compare.add_argument(
        "name", nargs="?", help="a mart or a schema; all marts if left out"
    )
    compare.add_argument(
        "--baseline",
        choices=ENVIRONMENTS,
        default="prod",
        help="environment to compare with",
    )

    add_command("test", _test).add_argument("subject", choices=["sources", "marts"])
    add_command("sql", _sql).add_argument("statement", help="a Spark SQL query")
    add_command("views", _views)
    add_command("unused", _unused)
    add_command("report", _report, jobs.REPORTS)
    add_command("run", _run, jobs.MAINTENANCE_JOBS)

    load = add_command("load", _load)
    load.add_argument(
        "table",
        choices=["staging", "transactions", "status-history", "tenant-snapshot"],
    )
    load.add_argument(
        "--batch",
        type=int,
        required=True,
        help="number to record with the changed rows",
    )
    load.add_argument(
        "--since", type=datetime.fromisoformat, help="first load time to include"
    )
    load.add_argument(
        "--before", type=datetime.fromisoformat, help="first load time to leave out"
    )

    stream = add_command("stream", _stream, jobs.STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most new files to take into one batch"
    )
    return parser
