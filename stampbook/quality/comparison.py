"""Diff marts to assess the impact of a code or settings change before it reaches production."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.rows import union_all
from stampbook.plans.model import Mart
from stampbook.sinks.warehouse import Warehouse


def count_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row counting unchanged, removed and added rows. Nulls compare equal and duplicates are counted.

    Columns that were added, dropped or changed type are listed in ``changed_columns`` and not compared.
    """
    changed_cols = sorted({name for name, _ in set(before.dtypes) ^ set(after.dtypes)})
    common_cols = [name for name in before.columns if name not in changed_cols]
    row_counts = (
        before.select(*common_cols, F.lit(False).alias("_is_after"))
        .union(after.select(*common_cols, F.lit(True)))
        .groupBy(*common_cols)
        .agg(
            F.count_if(~F.col("_is_after")).alias("_before"),
            F.count_if("_is_after").alias("_after"),
        )
    )
    unchanged = F.least("_before", "_after")
    removed = _sum_or_zero(F.col("_before") - unchanged)
    added = _sum_or_zero(F.col("_after") - unchanged)
    return row_counts.select(
        _sum_or_zero(unchanged).alias("rows_kept"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
        F.lit(", ".join(changed_cols) or None).cast("string").alias("changed_columns"),
        ((removed + added == 0) & F.lit(not changed_cols)).alias("identical"),
    )


def compare_marts(
    baseline: Warehouse, candidate: Warehouse, marts: Iterable[Mart]
) -> DataFrame:
    """Return one diff summary row per mart. Each mart must be published in both warehouses."""
    diffs = []
    for mart in marts:
        before, after = (
            warehouse.table(mart.schema, mart.table).read()
            for warehouse in (baseline, candidate)
        )
        diffs.append(
            count_differences(before, after).select(
                F.lit(mart.name).alias("model"), "*"
            )
        )
    return union_all(diffs)


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
