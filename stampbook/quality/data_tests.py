"""Data quality tests. Each test is a query for violations and passes when it returns no rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import cards, finance, tenant, users, vouchers
from stampbook.models.members import PLAN_COLUMNS
from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import compute_row_counts
from stampbook.plans.build import build_marts
from stampbook.plans.model import with_ancestors
from stampbook.plans.project import list_published_marts
from stampbook.quality.monitoring import record_findings
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables

# Expected primary key of each tested mart.
MART_KEYS = {
    users.USER_DAILY_REGISTRATIONS: ("date", "brand"),
    finance.REVENUE_SHARE_ACTIVE: ("date", "merchant"),
    cards.CARD_DAILY_EVENTS: ("date", "brand", *PLAN_COLUMNS),
    tenant.TENANT_PLAN_SNAPSHOT: ("date", "brand", *PLAN_COLUMNS),
    vouchers.VOUCHER_ATTRIBUTION: ("loyalty_card_id", "user_id", "voucher_code"),
}


@dataclass(frozen=True)
class DataTest:
    """A constraint on one or more columns, with a lazily evaluated DataFrame of its violations."""

    name: str
    columns: Sequence[str]
    offenders: DataFrame


def unique(df: DataFrame, *key_columns: str) -> DataTest:
    """Test for duplicate keys, treating nulls as equal."""
    return DataTest(
        "unique",
        key_columns,
        df.groupBy(*key_columns).count().filter(F.col("count") > 1),
    )


def not_null(df: DataFrame, *columns: str) -> DataTest:
    """Test for rows with a null in any of the given columns."""
    return DataTest(
        "not_null",
        columns,
        df.filter(" OR ".join(f"{column} IS NULL" for column in columns)),
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataTest:
    """Test for rows with a non-null value that is not in ``values``."""
    return DataTest(
        "accepted_values", [column], df.filter(~F.col(column).isin(*values))
    )


def relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str | None = None
) -> DataTest:
    """Test for rows with a non-null foreign key that is missing from the parent table."""
    parent_keys = parent_df.select(F.col(parent_key or column).alias(column))
    return DataTest(
        "relationships",
        [column],
        lookup_join(df.dropna(subset=column), parent_keys, column, "anti"),
    )


def run_tests(tests: Mapping[str, Sequence[DataTest]]) -> DataFrame:
    """Run all tests in a single query and return one row per ``table`` and test, including passing tests."""
    all_tests = [
        (table, test) for table, table_tests in tests.items() for test in table_tests
    ]
    failure_counts = compute_row_counts(
        {f"test_{i}": test.offenders for i, (_, test) in enumerate(all_tests)}
    )
    results = [
        F.struct(
            F.lit(table).alias("table"),
            F.lit(test.name).alias("test"),
            F.lit(", ".join(test.columns)).alias("column_name"),
            F.col(f"test_{i}").alias("failures"),
        )
        for i, (table, test) in enumerate(all_tests)
    ]
    return failure_counts.select(F.inline(F.array(*results))).withColumn(
        "passed", F.col("failures") == 0
    )


def source_tests(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test event sources for duplicate IDs, null users, orphaned foreign keys and unknown types; record the results."""
    events = {source: source.read(spark, source_dir) for source in tables.EVENT_SOURCES}
    all_users, all_cards, statuses = (
        source.read(spark, source_dir)
        for source in (tables.USERS, tables.CARDS, tables.STATUSES)
    )
    tests = {}
    for source, df in events.items():
        tests[source] = [
            unique(df, "event_id"),
            not_null(df, "user_id"),
            relationships(df, "user_id", all_users),
        ]
        if "loyalty_card_id" in df.columns:
            tests[source].append(relationships(df, "loyalty_card_id", all_cards))
    tests[tables.USER_EVENTS].append(
        accepted_values(
            events[tables.USER_EVENTS], "event_type", ["CREATED", "DELETED", "REFRESH"]
        )
    )
    tests[tables.CARD_ADDS].append(
        accepted_values(
            events[tables.CARD_ADDS],
            "auth_type",
            cards.JOIN_AUTH_TYPES + cards.LINK_AUTH_TYPES,
        )
    )
    tests[tables.STATUS_CHANGES].append(
        relationships(events[tables.STATUS_CHANGES], "to_status_id", statuses, "code")
    )
    results = run_tests(
        {source.name: table_tests for source, table_tests in tests.items()}
    )
    return record_findings(
        "source_tests", results.withColumnRenamed("table", "source"), warehouse
    )


def check_marts(warehouse: Warehouse) -> DataFrame:
    """Test published marts for duplicate and null keys and record the results. Failing tables stay published."""
    tests = {}
    for mart, key_columns in MART_KEYS.items():
        df = warehouse.table(mart.schema, mart.table).read()
        tests[mart.name] = [unique(df, *key_columns), not_null(df, *key_columns)]
    results = (
        run_tests(tests)
        .withColumnRenamed("table", "model")
        .join(list_published_marts(warehouse, MART_KEYS), "model")
    )
    findings = results.select(
        "model", "test", F.col("row_count").alias("rows_tested"), "failures", "passed"
    )
    return record_findings("mart_tests", findings, warehouse)


def build_and_test_marts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the marts in ``MART_KEYS``, then test their tables. Intended for development."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_marts(with_ancestors(MART_KEYS), source_dir, warehouse, settings)
    return check_marts(warehouse)
