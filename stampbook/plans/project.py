"""The warehouse's models, with entry points for the scheduled build and selective rebuilds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import (
    api,
    cards,
    errors,
    finance,
    lifecycle,
    members,
    staging,
    tenant,
    tenant_journeys,
    timeline,
    users,
    vouchers,
)
from stampbook.operators.rows import union_all
from stampbook.plans.build import build_marts
from stampbook.plans.model import FrameRegistry, Mart, with_ancestors
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse

VIEWS = (
    *staging.STAGING_VIEWS,
    members.USER_BRANDS,
    timeline.USER_EVENT_TIMELINE,
    cards.CARD_JOURNEY_LOG,
    cards.JOIN_JOURNEY_LOG,
    cards.LINK_JOURNEY_LOG,
    tenant.TENANT_USER_EVENTS,
)

TENANT_MARTS = (
    tenant.TENANT_USER_SNAPSHOT,
    tenant.TENANT_USERS_WITH_CARDS,
    tenant.TENANT_PLAN_SNAPSHOT,
    tenant_journeys.TENANT_CARD_JOURNEYS,
    tenant_journeys.ATTEMPT_FUNNEL,
    api.API_RESPONSE_HISTOGRAM,
)

# Marts are scheduled in this order, so those with downstream dependents come first.
MARTS = (
    lifecycle.PLAN_STATUS_CHANGE,
    lifecycle.USER_STATUS_CHANGE,
    cards.CARD_STATE_SNAPSHOT,
    cards.CARD_DAILY_EVENTS,
    vouchers.VOUCHER_ATTRIBUTION,
    errors.CARD_ERRORS,
    *TENANT_MARTS,
    users.USERS_WITH_CARD_RUNNING,
    users.USER_DAILY_REGISTRATIONS,
    finance.TRANSACTIONS_ENRICHED,
    finance.REVENUE_SHARE_ACTIVE,
    finance.REVENUE_SHARE_USERS,
    lifecycle.PLAN_STATUS_SNAPSHOT,
    lifecycle.PLAN_DAILY_REGISTRATIONS,
    lifecycle.USER_STATUS_SNAPSHOT,
    cards.CARD_COUNTS_COMBINED,
    vouchers.VOUCHER_MASKED,
)


def select_marts(selector: str) -> list[Mart]:
    """Return the marts whose name or schema matches ``selector``."""
    selected = [mart for mart in MARTS if selector in (mart.name, mart.schema)]
    if not selected:
        choices = sorted({name for mart in MARTS for name in (mart.name, mart.schema)})
        raise ValueError(
            f"no mart or schema is named {selector!r}; choose from {', '.join(choices)}"
        )
    return selected


def register_views(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Validate all twelve sources and register the staging and transformation models as temporary views."""
    registry = FrameRegistry(spark, source_dir, settings)
    for view in VIEWS:
        registry[view].createOrReplaceTempView(view.name)


def register_marts(warehouse: Warehouse) -> None:
    """Register each published mart as a temporary view under its model name."""
    for mart in MARTS:
        table = warehouse.table(mart.schema, mart.table)
        if table.exists():
            table.read().createOrReplaceTempView(mart.name)


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
    *,
    run_transformations: bool = True,
    build_id: str | None = None,
) -> DataFrame:
    """Run the scheduled build: validate the sources, publish every mart, and list the tables with their row counts.

    ``warehouse`` selects the environment and ``settings`` supplies today's date. If ``run_transformations`` is false,
    nothing is written and the result lists previously published tables. See ``build_marts`` for resuming builds
    and failure handling.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    register_views(spark, source_dir, settings)
    if run_transformations:
        build_marts(MARTS, source_dir, warehouse, settings, build_id=build_id)
    return list_published_marts(warehouse).select(
        "model", "schema_name", "table_name", "row_count"
    )


def rebuild_selected(
    selector: str,
    source_dir: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    *,
    include_ancestors: bool = True,
    build_id: str | None = None,
) -> DataFrame:
    """Rebuild one mart or schema, leaving unrelated tables unchanged, and list all published tables.

    If ``include_ancestors`` is false, upstream marts are read as last published instead of being rebuilt.
    """
    selected = select_marts(selector)
    marts = with_ancestors(selected) if include_ancestors else selected
    rebuilt_marts = build_marts(
        marts, source_dir, warehouse, settings, build_id=build_id
    )
    is_rebuilt = F.col("model").isin([mart.name for mart in rebuilt_marts])
    return list_published_marts(warehouse).select(
        "model", is_rebuilt.alias("rebuilt"), "row_count", "first_date", "last_date"
    )


def list_published_marts(
    warehouse: Warehouse, marts: Iterable[Mart] = MARTS
) -> DataFrame:
    """Return one row per published mart with its table name, publishing run, row count and date range."""
    schema = (
        "model string, schema_name string, table_name string, published_in_run int, "
        "row_count bigint, first_date date, last_date date"
    )
    metadata, date_dfs = [], []
    for mart in marts:
        table = warehouse.table(mart.schema, mart.table)
        if table.exists():
            df = table.read()
            day = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
            date_dfs.append(
                df.select(F.lit(len(metadata)).alias("place"), day.alias("day"))
            )
            metadata.append(
                F.struct(
                    F.lit(mart.name).alias("model"),
                    F.lit(mart.schema).alias("schema_name"),
                    F.lit(mart.table).alias("table_name"),
                    F.lit(table.note("run", 1)).alias("published_in_run"),
                )
            )
    if not metadata:
        return warehouse.spark.createDataFrame([], schema)
    # Aggregate all tables in a single stage. Each statistic is an array with one element per table.
    table_filters = [F.col("place") == index for index in range(len(metadata))]
    stats = union_all(date_dfs).select(
        F.array(*map(F.count_if, table_filters)).alias("row_count"),
        F.array(
            *(F.min(F.when(condition, F.col("day"))) for condition in table_filters)
        ).alias("first_date"),
        F.array(
            *(F.max(F.when(condition, F.col("day"))) for condition in table_filters)
        ).alias("last_date"),
    )
    exploded = stats.select(
        "*", F.posexplode(F.array(*metadata)).alias("place", "label")
    )
    return exploded.select(
        "label.*", *(F.col(name)[F.col("place")].alias(name) for name in stats.columns)
    )
