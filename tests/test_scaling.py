"""Test physical plan properties that cannot be verified from results on small datasets."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.analytics.spend import top_spenders
from stampbook.definitions import load_definition
from stampbook.models.finance import REVENUE_SHARE_ACTIVE, REVENUE_SHARE_USERS
from stampbook.models.lifecycle import PLAN_STATUS_CHANGE, USER_STATUS_CHANGE
from stampbook.models.tenant import TENANT_USER_SNAPSHOT
from stampbook.models.tenant_journeys import ATTEMPT_FUNNEL, TENANT_CARD_JOURNEYS
from stampbook.models.users import USERS_WITH_CARD_RUNNING
from stampbook.models.vouchers import join_issues_to_redemptions
from stampbook.operators.joins import lookup_join
from stampbook.operators.ordered import (
    order_by_time,
    with_lag_lead,
    with_running_aggregates,
)
from stampbook.operators.rows import deduplicate_with_counts
from stampbook.operators.skew import detect_skew_splits
from stampbook.plans.build import build_marts
from stampbook.plans.model import FrameRegistry
from stampbook.plans.project import MARTS, VIEWS
from stampbook.quality.monitoring import column_profile
from stampbook.sources import tables
from tests.support import (
    SOURCES,
    HOT_KEY_OPTIONS,
    make_arrow_table,
    assert_frames_equal,
    parse_timestamp,
    get_execution_count,
    to_spark_df,
    options,
    get_plans_since,
    run_sql,
    get_scans_since,
)

# Make Spark plan a few hundred thousand rows as it would plan terabytes of data.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_events(spark):
    """Yield skewed events in which every third row belongs to the same user."""
    with options(spark, LARGE_SCALE_SPARK_CONF):
        yield spark.range(0, 300_000, numPartitions=16).select(
            F.xxhash64("id").alias("event_id"),
            F.when(F.col("id") % 3 == 0, 0)
            .otherwise(F.col("id") % 5000)
            .alias("user_id"),
            F.expr(
                "timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, 0, int(id))"
            ).alias("at"),
        )


def measure_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the final stage's largest partition, forcing evaluation of every column."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    row_counts = [partition.rows for partition in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(hot_events):
    users = hot_events.groupBy("user_id").agg(F.min("at").alias("first_seen"))
    assert measure_max_partition_share(hot_events.join(users, "user_id", "left")) > 0.3
    assert measure_max_partition_share(lookup_join(hot_events, users, "user_id")) < 0.1


def test_sliced_windows_distribute_hot_key_from_single_input_partition(hot_events):
    events = hot_events.repartition("user_id")
    ordering = order_by_time(["user_id"], "at")
    assert (
        measure_max_partition_share(
            with_lag_lead(events, ordering, previous=["event_id"])
        )
        < 0.1
    )
    assert (
        measure_max_partition_share(
            with_running_aggregates(events, ordering, sums={"so_far": F.lit(1)})
        )
        < 0.1
    )


def test_hot_split_stays_distributed_with_adaptive_broadcast_enabled(spark, hot_events):
    adaptive_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.files.minPartitionNum": "16",
    }
    with options(spark, adaptive_broadcast_conf):
        _, hot_split = detect_skew_splits("user_id", hot_events)
        events = hot_split.gather(hot_events)
        first_seen = F.min("at")
        assert (
            measure_max_partition_share(
                hot_split.join(events, hot_events.groupBy("user_id").agg(first_seen))
            )
            < 0.2
        )
        assert (
            measure_max_partition_share(
                hot_split.with_aggregates(
                    events, ["user_id"], {"first_seen": first_seen}
                )
            )
            < 0.2
        )


def test_regular_keys_are_shuffled_once_across_chained_operators(hot_events, capsys):
    regular_split, _ = detect_skew_splits("user_id", hot_events)
    ordering = order_by_time(["user_id"], "at", hot=regular_split.is_hot)
    lagged_df = with_lag_lead(
        regular_split.gather(hot_events).distinct(), ordering, previous=["event_id"]
    )
    numbered_df = with_running_aggregates(
        lagged_df, ordering, sums={"so_far": F.lit(1)}
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_query_plan(numbered_df, capsys), re.MULTILINE
            )
        )
        == 1
    )
    assert measure_max_partition_share(numbered_df) < 0.1


@pytest.mark.parametrize("model", MARTS + VIEWS, ids=lambda model: model.name)
def test_model_plans_have_no_broadcasts_cartesian_products_or_python_udfs(
    spark, small, capsys, model
):
    frames = FrameRegistry(spark, small)
    for source in SOURCES:
        frames[source] = source.read(spark, small)
    initial_execution_count = get_execution_count(spark)
    with options(spark, LARGE_SCALE_SPARK_CONF):
        plans = [
            get_query_plan(frames[model], capsys),
            *get_plans_since(spark, initial_execution_count),
        ]
    assert not re.search("Broadcast|Cartesian|Python|Pandas|Arrow", "".join(plans))


def test_get_latest_versions_allows_column_pruning(spark, small, capsys):
    plan = get_query_plan(top_spenders(spark, small), capsys)
    assert "spend_amount" in plan and "settlement_key" not in plan


def test_column_profile_processes_one_column_per_task(spark, tangled, capsys):
    profile = column_profile(spark, tangled)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(profile, capsys)
    )
    expected_columns = [
        sorted({column, "inserted_date_time"})
        for column in tables.TRANSACTIONS.read(spark, tangled).columns
    ]
    assert sorted(
        sorted(re.findall(r"(\w+):", schema)) for schema in read_schemas
    ) == sorted(expected_columns)
    profile_rows = profile.withColumn("task", F.spark_partition_id()).collect()
    assert len({(row.task, row.column_name) for row in profile_rows}) == len(
        {row.task for row in profile_rows}
    )


def test_voucher_join_distributes_single_join_key_across_partitions(spark):
    voucher = {
        "loyalty_card_id": 1,
        "voucher_code": "reused",
        "date_issued": parse_timestamp("2023-01-01"),
    }
    rows = [
        {**voucher, "date_redeemed": parse_timestamp("2023-01-02"), "days_valid_for": n}
        for n in range(600)
    ]
    ownership_row = {
        "loyalty_card_id": 1,
        "user_id": 1,
        "channel": "A",
        "valid_from": datetime.min,
        "valid_to": datetime.max,
    }
    vouchers = deduplicate_with_counts(
        to_spark_df(spark, make_arrow_table(tables.VOUCHERS, rows)), "voucher_copies"
    )
    ownership = deduplicate_with_counts(
        to_spark_df(spark, make_arrow_table(tables.OWNERSHIP, [ownership_row])),
        "span_copies",
    )
    with options(spark, {**HOT_KEY_OPTIONS, "spark.sql.shuffle.partitions": "16"}):
        joined = join_issues_to_redemptions(
            vouchers,
            ownership,
            detect_skew_splits("loyalty_card_id", vouchers, paired=True)[1],
        )
        assert joined.count() == 600 * 600 and measure_max_partition_share(joined) < 0.2


def test_lifecycle_marts_scan_transactions_twice_regardless_of_skew_splits(
    spark, tangled, warehouse
):
    initial_execution_count = get_execution_count(spark)
    with options(spark, HOT_KEY_OPTIONS):
        build_marts([USER_STATUS_CHANGE, PLAN_STATUS_CHANGE], tangled, warehouse)
    scans = [
        description
        for description, _ in get_scans_since(spark, initial_execution_count)
    ]
    # One single-column scan detects hot users and another materializes the activity. Building the members adds one more.
    assert [
        sum(f"/{source.name}." in scan for scan in scans)
        for source in tables.EVENT_SOURCES
    ] == [3, 3, 2, 0, 2]
    activity_scans = [scan for scan in scans if "is_hot" in scan and "user_id" in scan]
    partition_filters = [
        re.search(r"PartitionFilters: \[.*?\]", scan)[0] for scan in activity_scans
    ]
    assert all("kind" in predicate for predicate in partition_filters) and {
        "NOT is_hot" in predicate for predicate in partition_filters
    } == {True, False}


def test_marts_share_source_scans_and_match_reference_sql_with_nulls_and_duplicates(
    spark, tangled, warehouse
):
    marts = [TENANT_USER_SNAPSHOT, TENANT_CARD_JOURNEYS, ATTEMPT_FUNNEL]
    marts += [USERS_WITH_CARD_RUNNING, REVENUE_SHARE_ACTIVE, REVENUE_SHARE_USERS]
    initial_execution_count = get_execution_count(spark)
    build_marts(marts, tangled, warehouse)
    scans = [
        description
        for description, _ in get_scans_since(spark, initial_execution_count)
    ]
    # One scan each for members, known users, and creation/deletion events.
    assert sum(f"/{tables.USER_EVENTS.name}." in scan for scan in scans) == 3
    # One scan each for members, successful card adds, and the tenant's card adds.
    assert sum(f"/{tables.CARD_ADDS.name}." in scan for scan in scans) == 3
    for mart in marts:
        assert_frames_equal(
            warehouse.table(mart.schema, mart.table).read(),
            run_sql(load_definition(mart.name), tangled),
        )
