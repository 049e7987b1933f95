"""Backfill selected months of published marts with late-arriving data, without rewriting other months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.functions.money import total
from stampbook.functions.time import truncate_to_month
from stampbook.operators.rows import union_all
from stampbook.plans.build import build_marts
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.monthly import MonthRange
from stampbook.sinks.warehouse import Warehouse


def backfill_marts(
    marts: Sequence[Mart],
    months: MonthRange,
    source_dir: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the given ``months`` of marts with a ``date`` column and return control totals for all their months.

    Monthly partitions within the range may be added or dropped. Those outside it are unchanged, even if stale.
    A mart whose backfill fails keeps all its previous rows; see ``build_marts``.
    """
    build_marts(marts, source_dir, warehouse, settings, months=months)
    return compute_monthly_control_totals(marts, warehouse)


def compute_monthly_control_totals(
    marts: Sequence[Mart], warehouse: Warehouse
) -> DataFrame:
    """Return the publishing run, row count, day count and control column sum for each mart and non-empty month."""

    def compute_mart_totals(mart: Mart) -> DataFrame:
        table = warehouse.monthly_table(mart.schema, mart.table)
        writes = table.last_writes()
        run_by_month = F.map_from_arrays(
            F.lit([*writes]).cast("array<date>"),
            F.lit([*writes.values()]).cast("array<int>"),
        )
        totals = (
            table.read()
            .groupBy(truncate_to_month("date").alias("report_month"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("date").cast("int").alias("days"),
                total(F.col(mart.control) if mart.control else F.lit(0)).alias(
                    "control_total"
                ),
            )
        )
        run_number = F.try_element_at(run_by_month, "report_month").alias(
            "published_in_run"
        )
        return totals.select(
            F.lit(mart.name).alias("model"),
            "report_month",
            run_number,
            *totals.columns[1:]
        )

    return union_all(map(compute_mart_totals, marts))
