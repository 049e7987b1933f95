"""Build and publish marts in dependency order."""

import logging
import textwrap
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stampbook.plans.model import (
    FrameRegistry,
    Mart,
    Model,
    View,
    get_upstream,
    with_ancestors,
)
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.monthly import MonthRange
from stampbook.sinks.warehouse import Warehouse
from stampbook.sinks.work import (
    materialize,
    temporary_intermediates,
    create_scratch_folder,
)

_log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when models fail to build. All marts that do not depend on them have been published."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        messages = [
            f"{name} failed: {textwrap.shorten(str(error), 300)}"
            for name, error in failed.items()
        ]
        super().__init__(
            "\n".join([*messages, *(f"{name} was skipped" for name in skipped)])
        )
        self.failed = failed
        self.skipped = skipped


def build_marts(
    marts: Sequence[Mart],
    source_dir: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    *,
    build_id: str | None = None,
    months: MonthRange | None = None,
    threads: int = 6,
) -> list[Mart]:
    """Overwrite the tables of ``marts``, up to ``threads`` at a time, and return the marts that were written.

    Upstream marts are read from their published tables, whether or not they are part of this build. If ``months``
    is set, only those partitions are overwritten, and any mart without a ``date`` column fails.

    A ``build_id`` makes the build resumable. It is committed with each table, so a later call with the same ID
    skips completed marts and builds only the rest.

    Raises:
        BuildError: At the end of the build, if a mart failed. It and its downstream marts keep their previous tables.
    """
    spark = warehouse.spark
    tables = {
        mart: warehouse.table(mart.schema, mart.table) for mart in with_ancestors(marts)
    }
    metadata = (
        {"build_id": build_id, "run": _start_run(warehouse, build_id)}
        if build_id
        else {}
    )
    pending = [
        mart
        for mart in marts
        if not build_id or tables[mart].note("build_id") != build_id
    ]
    registry = FrameRegistry(spark, source_dir, settings)
    scratch_dir = create_scratch_folder(spark, "build")

    def build_model(model: Model) -> None:
        for parent in get_upstream(model):
            if isinstance(parent, Mart):
                registry[parent] = tables[parent].read()
        if isinstance(model, View):
            registry[model] = materialize(registry[model], scratch_dir, model.split_by)
            return
        with temporary_intermediates(spark):
            _write_mart(model, registry[model], warehouse, months, metadata)
        _log.info("published %s as %s.%s", model.name, model.schema, model.table)

    try:
        _run_in_dependency_order(
            spark,
            [*_select_views_to_materialize(pending), *pending],
            build_model,
            threads,
        )
    finally:
        scratch_dir.remove()
    return pending


def publish(
    mart: Mart,
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild a mart after its upstream marts, then read back and return the published table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_marts(with_ancestors([mart]), source_dir, warehouse, settings)
    return warehouse.table(mart.schema, mart.table).read()


def _write_mart(
    mart: Mart,
    df: DataFrame,
    warehouse: Warehouse,
    months: MonthRange | None,
    metadata: dict,
) -> None:
    monthly_table = warehouse.monthly_table(mart.schema, mart.table, mart.summary)
    if months:
        monthly_table.backfill(df, months)
    elif "date" in df.columns:
        monthly_table.replace(df, **metadata)
    else:
        warehouse.table(mart.schema, mart.table).replace(df, **metadata)
    if warehouse.use_catalog:
        warehouse.expose(mart.schema, mart.table)


def _start_run(warehouse: Warehouse, build_id: str) -> int:
    """Record a new run of this build and return its 1-based run number."""
    runs_dir = warehouse.location("_builds", build_id)
    run_number = len(runs_dir.glob("*.started")) + 1
    (runs_dir / f"{run_number}.started").create("")
    return run_number


def _select_views_to_materialize(marts: Sequence[Mart]) -> list[View]:
    """Return the views to materialize. Each counts as one consumer of its upstream views, however many marts read it."""
    materialized: list[View] = []
    for view in reversed(
        dict.fromkeys(node for mart in marts for node in _get_inlined_views(mart))
    ):
        consumer_count = sum(
            view in _get_inlined_views(model, materialized)
            for model in (*marts, *materialized)
        )
        if view.split_by or (view.shared and consumer_count > 1):
            materialized.insert(0, view)
    return materialized


def _get_inlined_views(model: Model, materialized: Sequence[View] = ()) -> list[View]:
    """Return the views in a model's own query, without traversing past other marts or ``materialized`` views."""
    views = []
    for parent in model.reads:
        if isinstance(parent, View):
            views += (
                [parent]
                if parent in materialized
                else [*_get_inlined_views(parent, materialized), parent]
            )
    return list(dict.fromkeys(views))


def _run_in_dependency_order(
    spark: SparkSession,
    models: Sequence[Model],
    build_model: Callable[[Model], None],
    threads: int,
) -> None:
    """Build each model once its dependencies have succeeded. Models downstream of a failure are skipped."""
    pending = list(models)
    running: dict[Future, Model] = {}
    unfinished = set(models)
    failed: dict[str, Exception] = {}
    with ThreadPoolExecutor(threads) as pool:
        while True:
            ready = [
                model for model in pending if unfinished.isdisjoint(get_upstream(model))
            ]
            for model in ready[: threads - len(running)]:
                pending.remove(model)
                running[
                    pool.submit(inheritable_thread_target(spark)(build_model), model)
                ] = model
            if not running:
                break
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                model = running.pop(future)
                try:
                    future.result()
                    unfinished.remove(model)
                except Exception as error:
                    _log.exception("%s failed", model.name)
                    failed[model.name] = error
    if failed:
        raise BuildError(failed, [model.name for model in pending]) from next(
            iter(failed.values())
        )
