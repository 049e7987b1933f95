"""Tests for source reads and atomic table writes."""

import csv
import json
import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stampbook.models.staging import stage_sources
from stampbook.models.users import user_daily_registrations
from stampbook.plans.project import warehouse_build
from stampbook.sinks.exports import CsvExport
from stampbook.sinks.files import Location
from stampbook.sinks.tables import (
    CHANGE_COLUMN,
    DELETE,
    INSERT,
    UPDATE,
    MissingTableError,
    Table,
)
from stampbook.sinks.work import materialize, create_scratch_folder
from stampbook.sources import tables
from stampbook.sources.reading import MissingColumnError
from stampbook.streaming.runner import StreamRun
from stampbook.streaming.users import stream_daily_registrations
from tests.support import (
    SOURCES,
    make_arrow_table,
    assert_frames_equal,
    parse_timestamp,
    to_spark_df,
    collect_sorted_rows,
)


@pytest.fixture
def location(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "table"))


def test_read_ignores_extra_columns_and_reports_missing_columns(spark, tmp_path):
    statuses = {
        "CODE": [1],
        "status_type": ["Error"],
        "status_group": ["User"],
        "status_rollup": ["x"],
        "extra": [2],
    }
    for folder, columns in {
        "whole": list(statuses),
        "short": ["CODE", "status_group"],
    }.items():
        (tmp_path / folder).mkdir()
        pq.write_table(
            pa.table(statuses).select(columns),
            tmp_path / folder / "status_lookup.parquet",
        )
    assert collect_sorted_rows(
        tables.STATUSES.read(spark, str(tmp_path / "whole"))
    ) == [(1, "Error", "User", "x")]
    for read in (tables.STATUSES.read, tables.STATUSES.read_stream):
        with pytest.raises(
            MissingColumnError,
            match="status_lookup .* lacks: status_type, status_rollup",
        ):
            read(spark, str(tmp_path / "short"))


def test_missing_column_in_later_file_fails_staging_builds_and_streams(
    spark, warehouse, tmp_path
):
    for source in SOURCES:
        (tmp_path / f"{source.name}.parquet").mkdir()
    signup = {
        "user_id": 1,
        "event_type": "CREATED",
        "event_date_time": parse_timestamp("2023-01-01"),
    }
    events = make_arrow_table(tables.USER_EVENTS, [signup])
    table_dir = tmp_path / "fact_user.parquet"
    pq.write_table(events, table_dir / "first.parquet")

    def write_file_with_missing_column(batch_df):
        pq.write_table(events.drop("event_type"), table_dir / "second.parquet")
        return batch_df

    run = StreamRun(spark, str(tmp_path), "copy", warehouse, every="1 second")
    expected_error = "second.parquet lacks: event_type"
    with pytest.raises(StreamingQueryException, match=expected_error):
        run.append(run.read(tables.USER_EVENTS), write_file_with_missing_column)
    assert collect_sorted_rows(run.table.read(), "event_type") == [("CREATED",)]
    for job in (stage_sources, partial(warehouse_build, warehouse=warehouse)):
        with pytest.raises(MissingColumnError, match=expected_error):
            job(spark, str(tmp_path))
    assert [path.name for path in Path(warehouse.root).glob("dev/*")] == ["live"]


def test_validates_file_schemas_on_hadoop_only_filesystem(spark, tmp_path):
    statuses = make_arrow_table(tables.STATUSES, [{"code": 1}])
    table_dir = tmp_path / "status_lookup.parquet"
    table_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./in", tmp_path.as_uri()
    )
    pq.write_table(statuses, table_dir / "first load.parquet")
    assert tables.STATUSES.read(spark, "viewfs://mounted/in").count() == 1
    pq.write_table(statuses.drop("code"), table_dir / "second.parquet")
    with pytest.raises(MissingColumnError, match="second.parquet lacks: code"):
        tables.STATUSES.read(spark, "viewfs://mounted/in")


def test_reads_sources_from_catalog_tables(spark, small):
    spark.sql("CREATE DATABASE loaded")
    events_df = tables.USER_EVENTS.read(spark, small)
    events_df.toDF(*map(str.upper, events_df.columns)).withColumn(
        "extra", F.lit(1)
    ).write.saveAsTable("loaded.fact_user")
    for job in (user_daily_registrations, stream_daily_registrations):
        assert_frames_equal(job(spark, "catalog:loaded"), job(spark, small))

    tables.STATUSES.read(spark, small).drop("code").write.saveAsTable(
        "loaded.status_lookup", format="orc"
    )
    with pytest.raises(MissingColumnError, match="loaded.status_lookup lacks: code"):
        tables.STATUSES.read(spark, "catalog:loaded")


def test_failed_write_preserves_previous_version(spark, location):
    table = Table(location)
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(3), batch=1)
    with pytest.raises(Exception, match="half way"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 90, "half way").isNull()
            )
        )
    assert collect_sorted_rows(Table(location).read()) == [(0,), (1,), (2,)]
    assert Table(location).note("batch") == 1


def test_discard_superseded_only_deletes_folders_from_current_run(spark, location):
    Table(location).replace(spark.range(1))
    table = Table(location)
    previous_df = table.read()
    table.replace(spark.range(2))
    table.replace(table.read().union(spark.range(1)))
    table.discard_superseded()
    assert len(location.glob("data-*")) == 2
    (unused_folder,) = table.unused_folders()
    assert unused_folder.name in previous_df.inputFiles()[0]
    assert (previous_df.count(), table.read().count()) == (1, 3)


def test_second_writer_cannot_overwrite_commit_file(location):
    (location / "note").create("first")
    with pytest.raises(FileExistsError):
        (location / "note").create("second")
    assert (location / "note").read_text() == "first"


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, location):
    table = Table(location, max_folders=3)
    expected = {}
    rng = random.Random(8)
    for batch in range(6):
        rows_by_key = {
            key: [(key, batch)] * rng.randint(1, 2)
            for key in rng.sample([None, 0, 1, 2, 3, 4], 3)
        }
        table.upsert(
            spark.createDataFrame(sum(rows_by_key.values(), []), "key int, batch int"),
            ["key"],
            batch=batch,
        )
        expected.update(rows_by_key)
        assert_frames_equal(
            Table(location).read(),
            spark.createDataFrame(sum(expected.values(), []), "key int, batch int"),
        )
        assert len(table.current().folders) <= 3 and table.note("batch") == batch
    with pytest.raises(ValueError, match="has the key"):
        table.append(table.read())


def test_compaction_skips_large_folder_and_preserves_tombstones(spark, location):
    table = Table(location, max_folders=3)
    table.upsert(spark.range(50_000).withColumn("value", F.xxhash64("id")), ["id"])
    (large_folder,) = table.current().folders
    changes = [
        (0, DELETE),
        (1, DELETE),
        (1, INSERT),
        (2, UPDATE),
        (-1, INSERT),
        (-2, INSERT),
        (-2, DELETE),
    ]
    for value, (key, change_type) in enumerate(changes):
        table.upsert(
            to_spark_df(
                spark,
                pa.table({"id": [key], "value": [value], CHANGE_COLUMN: [change_type]}),
            ),
            ["id"],
        )
    assert table.current().folders[0] == large_folder
    assert collect_sorted_rows(table.read().filter("id < 3")) == [
        (-1, 4),
        (1, 2),
        (2, 3),
    ]
    assert table.read().count() == 50_000


def test_current_returns_latest_commit_for_any_log_length(spark, location):
    table = Table(location)
    table.replace(spark.range(1))
    first_commit = json.loads((location / "_commits/0000000001.json").read_text())
    for version in range(2, 20):
        (location / f"_commits/{version:010d}.json").create(
            json.dumps({**first_commit, "number": version})
        )
        assert table.current().number == version


def test_csv_export_round_trips_special_characters(spark, location):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "\\N",
        "#",
        "'",
        "é",
        "𝄞",
        "null",
        "\0",
        "﻿",
        "a",
    ]
    rng = random.Random(9)
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    arrow_table = pa.table(
        {
            "id": range(len(texts)),
            "month": ["2023-03"] * len(texts),
            "middle": texts,
            "moment": [parse_timestamp("2023-03-12 02:30:00.000001")] * len(texts),
            "last": texts[::-1],
        }
    )
    export = CsvExport(
        location / "current", location / "history", folder_column="month"
    )
    export.replace(to_spark_df(spark, arrow_table))
    assert_frames_equal(
        export.read(to_spark_df(spark, arrow_table).schema), arrow_table
    )

    csv_reader_values = {}
    for path in Path(location.path).glob("current/month=2023-03/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_reader_values.update(
                {int(row["id"]): row["middle"] for row in csv.DictReader(file)}
            )
    assert csv_reader_values == {
        row_id: text or "" for row_id, text in enumerate(texts)
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(5).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "rows")
