"""Compare operators with plain window and brute-force implementations on data with a hot key, null keys and ties."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stampbook.functions.time import (
    DAY,
    HOUR,
    count_boundaries_crossed,
    truncate_to_hour,
)
from stampbook.operators.covering import with_interval_max
from stampbook.operators.daily import compute_daily_totals
from stampbook.operators.ordered import (
    order_by_time,
    with_lag_lead,
    with_running_aggregates,
)
from stampbook.operators.periods import with_period_sums
from stampbook.operators.quantiles import (
    percentile,
    upper_middle,
    compute_exact_quantiles,
)
from stampbook.operators.ranges import range_join
from stampbook.operators.rows import get_latest_versions, repeat_rows, union_all
from stampbook.operators.skew import detect_skew_splits
from tests.support import (
    HOT_KEY_OPTIONS,
    assert_frames_equal,
    parse_timestamp,
    to_spark_df,
    options,
    collect_sorted_rows,
)


def random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near the Unix epoch or a DST transition, with frequent ties and same-hour values."""
    base = rng.choice([datetime(1969, 12, 31, 22), datetime(2023, 3, 12)])
    return base + timedelta(
        minutes=20 * rng.randrange(18), microseconds=rng.choice([0, 0, 1, -1])
    )


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    rows = [
        {
            "id": n,
            "key": rng.choice([0, 0, None, n % 40]),
            "event_date_time": random_timestamp(rng),
            "value": n % 17 - 5,
        }
        for n in range(600)
    ]
    return to_spark_df(spark, pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def spans(spark):
    rng = random.Random(2)
    rows = []
    for n in range(300):
        start = random_timestamp(rng)
        end = rng.choice(
            [
                start,
                None,
                start + timedelta(minutes=rng.randrange(90)),
                random_timestamp(rng),
            ]
        )
        rows.append(
            {
                "key": rng.choice([0, n % 30]),
                "start": start,
                "end": end,
                "worth": rng.randrange(1000),
            }
        )
    rows.append(
        {
            "key": 0,
            "start": parse_timestamp("2023-03-12 04:00"),
            "end": datetime.max,
            "worth": -1,
        }
    )
    return to_spark_df(spark, pa.Table.from_pylist(rows))


@pytest.fixture
def both_lanes(spark, events):
    with options(spark, HOT_KEY_OPTIONS):
        return detect_skew_splits("key", events)


def test_skew_splits_cover_each_row_once_and_allow_null_hot_key(events, both_lanes):
    regular_split, hot_split = both_lanes
    assert (regular_split.is_hot, hot_split.is_hot) == (False, True)
    assert collect_sorted_rows(hot_split.keep(events).select("key").distinct()) == [
        (0,),
        (None,),
    ]
    assert_frames_equal(union_all(split.gather(events) for split in both_lanes), events)


def test_small_or_unskewed_sources_have_no_hot_split(spark, events):
    assert [split.is_hot for split in detect_skew_splits("key", events)] == [False]
    with options(spark, HOT_KEY_OPTIONS):
        assert [split.is_hot for split in detect_skew_splits("id", events)] == [False]


def test_skew_splits_match_plain_join_and_window_aggregate(events, both_lanes):
    key_counts = events.dropna(subset="key").groupBy("key").count()
    result = union_all(
        split.with_aggregates(
            split.join(split.gather(events), key_counts),
            ["key", "value"],
            {"last": F.max("id")},
        )
        for split in both_lanes
    )
    max_id = F.max("id").over(Window.partitionBy("key", "value"))
    assert_frames_equal(
        result, events.join(key_counts, "key", "left").withColumn("last", max_id)
    )


def test_get_latest_versions_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")],
        "id int, v int, s string",
    )
    assert collect_sorted_rows(get_latest_versions(df, "id", "v")) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_lag_lead_matches_plain_window(events, hot):
    window = Window.partitionBy("key").orderBy("event_date_time", "id")
    expected = events.withColumns(
        {"previous_id": F.lag("id").over(window), "next_id": F.lead("id").over(window)}
    )
    ordering = order_by_time(["key"], "event_date_time", "id", hot=hot)
    assert_frames_equal(
        with_lag_lead(events, ordering, previous=["id"], following=["id"]), expected
    )


@pytest.mark.parametrize("hot", [False, True])
def test_running_aggregates_match_plain_window(events, hot):
    window = Window.partitionBy("key")
    value = F.col("value")
    sparse_id = F.when(value == 3, F.col("id"))
    expected = events.withColumns(
        {
            "sum": F.sum(value).over(window.orderBy("event_date_time")),
            "max": F.max(sparse_id).over(window.orderBy("event_date_time")),
            "total": F.sum(value).over(window),
        }
    )
    ordering = order_by_time(["key"], "event_date_time", hot=hot)
    assert_frames_equal(
        with_running_aggregates(
            events, ordering, {"sum": value}, {"max": sparse_id}, {"total": value}
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_range_join_matches_plain_between_join(events, spans, both_lanes, how):
    join_condition = (events.key == spans.key) & events.event_date_time.between(
        spans.start, spans.end
    )
    expected = events.join(spans, join_condition, how).drop(spans.key)
    joined = union_all(
        range_join(
            split.keep(events),
            split.keep(spans),
            split,
            "event_date_time",
            "start",
            "end",
            how,
        )
        for split in both_lanes
    )
    assert_frames_equal(joined, expected)


def test_interval_max_matches_max_over_range_join(events, spans):
    join_condition = (events.key == spans.key) & events.event_date_time.between(
        spans.start, spans.end
    )
    joined = events.join(spans, join_condition, "left").drop(spans.key)
    expected = joined.groupBy(*events.columns).agg(F.max("worth").alias("worth"))
    assert_frames_equal(
        with_interval_max(
            events, spans, "key", "event_date_time", "start", "end", "worth"
        ),
        expected,
    )


def test_period_sums_include_start_and_exclude_end(events, both_lanes):
    anchors = events.select("id", "key", F.col("event_date_time").alias("at"))
    periods = {"ever": (None, timedelta()), "near": (-HOUR, HOUR)}
    result = with_period_sums(
        anchors, "at", events, ["key"], {"value": F.col("value")}, periods, both_lanes
    )
    rows = collect_sorted_rows(events)
    expected = [
        (
            anchor_id,
            sum(
                value
                for _, event_key, event_time, value in rows
                if event_key == key and event_time < anchor_time
            ),
            sum(
                value
                for _, event_key, event_time, value in rows
                if event_key == key
                and anchor_time - HOUR <= event_time < anchor_time + HOUR
            ),
        )
        for anchor_id, key, anchor_time, _ in rows
    ]
    assert collect_sorted_rows(result, "id", "value_ever", "value_near") == expected


def test_daily_totals_match_brute_force(spark):
    rng = random.Random(3)
    days = [date(2023, 1, 1) + n * DAY for n in range(40)]
    intervals = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(days),
            rng.choice([*days, None]),
            rng.choice([0, 2, None]),
        )
        for _ in range(40)
    ]
    calendar = [day for day in days[2:] if day.day != 9]
    today = days[33]
    expected = Counter()
    for group, start, end, weight in intervals:
        for day in calendar:
            if start <= day < (end or date.max) and day <= today:
                expected[day, group] += weight or 0
    result = compute_daily_totals(
        spark.createDataFrame(
            intervals, "group string, from_date date, until_date date, weight int"
        ),
        ["group"],
        {"total": F.col("weight")},
        spark.createDataFrame([(day,) for day in calendar], "date date"),
        today,
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        (*key, total) for key, total in expected.items()
    )


def test_exact_quantiles_match_indexing_sorted_values(spark):
    rng = random.Random(4)
    groups = {
        size: [round(rng.gauss(0, 1) * 10 ** rng.randrange(12)) for _ in range(size)]
        for size in (1, 2, 10, 999)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    positions = {"p50": percentile(50), "upper": upper_middle, "p99": percentile(99)}
    result = compute_exact_quantiles(
        spark.createDataFrame(rows, "group int, value long"),
        ["group"],
        "value",
        positions,
    )
    expected = [
        (
            n,
            n,
            *(
                sorted(values)[index]
                for index in (math.ceil(n / 2) - 1, n // 2, math.ceil(n * 0.99) - 1)
            ),
        )
        for n, values in groups.items()
    ]
    assert collect_sorted_rows(result) == expected


def test_repeat_rows_numbers_copies_uniquely_and_distributes_large_counts(spark):
    counts = spark.createDataFrame(
        [("few", 1), ("edge", 10_000), ("many", 250_001)], "name string, times long"
    )
    copies = repeat_rows(counts, "times", "number").withColumn(
        "task", F.spark_partition_id()
    )
    summary = copies.groupBy("times").agg(
        F.count("*"),
        F.count_distinct("number"),
        F.max("number"),
        F.count_distinct("task") > 1,
    )
    assert collect_sorted_rows(summary) == [
        (n, n, n, n, n > 10_000) for n in (1, 10_000, 250_001)
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    timestamps = pa.table(
        {
            "start": [parse_timestamp("2023-03-12 01:59:59")],
            "end": [parse_timestamp("2023-03-12 02:30:00.5")],
        }
    )
    with options(spark, {"spark.sql.session.timeZone": zone}):
        result = to_spark_df(spark, timestamps).select(
            count_boundaries_crossed("start", "end", HOUR), truncate_to_hour("end")
        )
        assert collect_sorted_rows(result) == [(1, parse_timestamp("2023-03-12 02:00"))]
