"""Tests that streaming output is independent of row order, batching, duplicates and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stampbook import Settings
from stampbook.sinks.tables import Table
from stampbook.sources import tables
from stampbook.streaming.runner import StreamRun
from stampbook.streaming.users import stream_dormancy_alerts, stream_user_sessions
from tests.support import (
    make_arrow_table,
    assert_frames_equal,
    parse_timestamp,
    day,
    collect_sorted_rows,
)

STREAMING_SOURCES = (*tables.EVENT_SOURCES, tables.API_CALLS)


def write_source_batch(
    source_dir: str, landing_dir: Path, batch_index: int, num_batches: int
) -> None:
    """Split each streaming source into random batches and write one to the landing directory."""
    for source in STREAMING_SOURCES:
        arrow_table = pq.read_table(f"{source_dir}/{source.name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (landing_dir / f"{source.name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_index::num_batches]),
            landing_dir / f"{source.name}.parquet" / f"{batch_index}.parquet",
        )


def inject_failure_at_next_commit(monkeypatch, after_commit: bool) -> None:
    """Raise just before or after the live table commit, once the batch is already in the job's event log."""
    original_commit = Table._commit

    def failing_commit(table, *args, **kwargs):
        is_event_log = table.location.name == "_events"
        result = (
            original_commit(table, *args, **kwargs)
            if after_commit or is_event_log
            else None
        )
        if not is_event_log:
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(Table, "_commit", failing_commit)


def test_micro_batches_enable_aqe_for_skew_joins(spark, small, warehouse):
    def assert_aqe_enabled(batch_df):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return batch_df

    run = StreamRun(spark, small, "copy", warehouse)
    assert_frames_equal(
        run.append(run.read(tables.STATUSES), assert_aqe_enabled),
        tables.STATUSES.read(spark, small),
    )


def write_visit_batch(landing_dir: Path, *timestamps: str) -> str:
    """Write a file of visit events for one user and an empty file for each other streaming source."""
    for source in STREAMING_SOURCES:
        table_dir = landing_dir / f"{source.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        batch_index = len(list(table_dir.iterdir()))
        visits = [
            {
                "event_id": 1000 * batch_index + i,
                "user_id": 1,
                "event_type": "REFRESH",
                "event_date_time": parse_timestamp(timestamp),
            }
            for i, timestamp in enumerate(timestamps)
        ]
        arrow_table = make_arrow_table(
            source, visits if source is tables.USER_EVENTS else []
        )
        pq.write_table(arrow_table, table_dir / f"{batch_index}.parquet")
    return str(landing_dir)


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    session_starts = [
        "2023-05-01 10:00",
        "2023-05-01 11:00",
        "2023-05-01 11:30:00.000001",
    ]
    sources = write_visit_batch(tmp_path / "arriving", *session_starts)
    assert collect_sorted_rows(
        stream_user_sessions(spark, sources, warehouse=warehouse), "events"
    ) == [(1,), (1,), (1,)]
    write_visit_batch(tmp_path / "arriving", "2023-05-01 10:30")
    assert collect_sorted_rows(
        stream_user_sessions(spark, sources, warehouse=warehouse),
        "session_start",
        "events",
    ) == [
        (parse_timestamp("2023-05-01 10:00"), 3),
        (parse_timestamp("2023-05-01 11:30:00.000001"), 1),
    ]


def test_sessions_extend_across_day_boundaries(spark, warehouse, tmp_path):
    three_day_session = [
        f"2023-05-0{1 + i // 48} {i % 48 // 2:02d}:{i % 2 * 30:02d}" for i in range(144)
    ]
    sources = write_visit_batch(
        tmp_path / "arriving",
        *three_day_session,
        "2023-07-01 23:50",
        "2023-09-02 00:10",
    )
    stream_user_sessions(spark, sources, warehouse=warehouse)
    write_visit_batch(
        tmp_path / "arriving",
        "2023-05-03 23:45",
        "2023-07-02 00:20",
        "2023-09-01 23:40",
    )
    assert collect_sorted_rows(
        stream_user_sessions(spark, sources, warehouse=warehouse),
        "session_end",
        "events",
    ) == [
        (parse_timestamp("2023-05-03 23:45"), 145),
        (parse_timestamp("2023-07-02 00:20"), 2),
        (parse_timestamp("2023-09-02 00:10"), 2),
    ]


def test_dormancy_alerts_fire_when_due_and_are_retracted_by_late_events(
    spark, warehouse, tmp_path
):
    def collect_alerts(as_of_date: str) -> list[tuple]:
        alerts_df = stream_dormancy_alerts(
            spark,
            str(tmp_path / "arriving"),
            Settings(day(as_of_date)),
            warehouse=warehouse,
        )
        return collect_sorted_rows(alerts_df, "dormant_date", "returned_date")

    write_visit_batch(tmp_path / "arriving", "2023-05-01", "2023-06-10")
    assert collect_alerts("2023-06-01") == [(day("2023-05-31"), None)]
    assert collect_alerts("2023-07-10") == [
        (day("2023-05-31"), day("2023-06-10")),
        (day("2023-07-10"), None),
    ]
    write_visit_batch(tmp_path / "arriving", "2023-05-31")
    assert collect_alerts("2023-07-10") == [(day("2023-07-10"), None)]
