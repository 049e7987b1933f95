"""Test helpers for writing source tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from stampbook.operators.skew import HOT_KEY_ROWS_CONF
from stampbook.sources import tables
from stampbook.sources.reading import Source

SOURCES = [source for source in vars(tables).values() if isinstance(source, Source)]

# Spark settings that treat only the most frequent keys as hot in a dataset of a few hundred rows.
HOT_KEY_OPTIONS = {
    HOT_KEY_ROWS_CONF: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


@contextmanager
def options(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build a table with the source's schema. Event IDs and load times get defaults; other missing fields are null."""
    rows_with_defaults = []
    for event_id, row in enumerate(rows, start=1):
        event_time = row.get("event_date_time")
        rows_with_defaults.append(
            {
                "event_id": event_id,
                "inserted_date_time": event_time,
                "updated_date_time": event_time,
                **row,
            }
        )
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(source.schema))
    )


def to_spark_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping timezone-naive timestamps as TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_sources(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all sources as Parquet. Omitted tables are empty, except ``dim_date``, which covers 2023 to early 2024."""
    rows.setdefault(
        "dim_date", [{"date": date(2023, 1, 1) + timedelta(days=n)} for n in range(400)]
    )
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, rows.pop(source.name, [])),
            folder / f"{source.name}.parquet",
        )
    assert not rows, f"unknown sources: {list(rows)}"
    return str(folder)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls last), optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        column.to_pylist()
        for column in table.select(columns or table.column_names).columns
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def get_scans_since(
    spark: SparkSession, start_execution_id: int
) -> list[tuple[str, int]]:
    """Return the description and output row count of each Parquet or ORC scan from ``start_execution_id`` onward."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    for execution_id in range(start_execution_id, get_execution_count(spark)):
        if status_store.execution(execution_id).isEmpty():
            continue
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString("\n"),
            )
        )
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if node.name().startswith(("Scan parquet", "Scan orc")):
                metric_id = re.search(
                    r"number of output rows,(\d+)", node.metrics().toString()
                )[1]
                scans.append(
                    (
                        metric_id,
                        node.desc(),
                        int(metric_values.get(metric_id, "0").replace(",", "")),
                    )
                )
    return [(description, row_count) for _, description, row_count in set(scans)]


def get_plans_since(spark: SparkSession, start_execution_id: int) -> list[str]:
    """Return the physical plan of each query from ``start_execution_id`` onward."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = map(
        status_store.execution, range(start_execution_id, get_execution_count(spark))
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_execution_count(spark: SparkSession) -> int:
    """Return the execution ID that will be assigned to the session's next query."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    return (
        status_store.executionsList().last().executionId() + 1
        if status_store.executionsCount()
        else 0
    )


def count_scanned_rows(df: DataFrame, folder: str) -> int:
    """Execute ``df`` and count the rows scanned from files whose path contains ``folder``."""
    start_execution_id = get_execution_count(df.sparkSession)
    df.write.format("noop").mode("append").save()
    return sum(
        row_count
        for description, row_count in get_scans_since(
            df.sparkSession, start_execution_id
        )
        if f"/{folder}" in description
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        frame.toArrow() if isinstance(frame, DataFrame) else frame
        for frame in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
