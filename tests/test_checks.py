"""Boundary tests for the data quality checks, using inputs small enough to verify by hand."""

from decimal import Decimal

import pytest

from stampbook.quality import monitoring, ownership
from stampbook.quality.quarantine import unknown_user_quarantine
from stampbook.quality.reconciliation import spend_reconciliation
from tests.support import day, collect_sorted_rows, write_sources
from tests.test_models import CARDS, make_event, date_from_offset
from tests.test_reports import ONE_MICROSECOND, moment, make_purchase


@pytest.fixture
def sources(tmp_path):
    return lambda **rows: write_sources(
        tmp_path / "sources", dim_loyalty_card=CARDS, **rows
    )


def span(card_id: int, user_id: int, valid_from, valid_to) -> dict:
    return {
        "loyalty_card_id": card_id,
        "user_id": user_id,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }


def test_row_is_late_only_when_load_lag_exceeds_one_day(spark, sources):
    loads = [(1, moment(1)), (1, moment(1)), (2, moment(1) + ONE_MICROSECOND)]
    source_dir = sources(
        fact_user=[
            make_event(0, event_id=event_id, inserted_date_time=load_time)
            for event_id, load_time in loads
        ]
    )
    assert collect_sorted_rows(monitoring.load_freshness(spark, source_dir)) == [
        ("fact_user", date_from_offset(1), 3, 2, 1, 86_400, moment(0), moment(0))
    ]


def test_flags_only_volumes_beyond_three_stddevs_including_empty_days(spark):
    volumes = {
        "at the limit": [1, 2, 3, 5],
        "beyond": [1, 2, 3, 6],
        "stopped": [2, 2, 2],
    }
    rows = [
        (source, moment(n))
        for source, daily_counts in volumes.items()
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    events_df = spark.createDataFrame(
        rows, "source string, event_date_time timestamp_ntz"
    ).coalesce(1)
    result_df = monitoring.flag_unusual_days(
        events_df, date_from_offset(3), baseline_days=3
    ).dropna(subset="baseline_mean")
    assert collect_sorted_rows(result_df) == [
        ("at the limit", date_from_offset(3), 5, 2.0, 1.0, False),
        ("beyond", date_from_offset(3), 6, 2.0, 1.0, True),
        ("stopped", date_from_offset(3), 0, 2.0, 0.0, True),
    ]


def test_column_profile_distinguishes_empty_from_null_and_measures_length_in_characters(
    spark, sources
):
    source_dir = sources(
        fact_transaction=[
            make_purchase(0, provider_slug=slug) for slug in ("café", "café", "", None)
        ]
    )
    profile_df = monitoring.column_profile(spark, source_dir).filter(
        "column_name IN ('provider_slug', 'merchant_id')"
    )
    assert collect_sorted_rows(profile_df) == [
        (day("2023-01-01"), "merchant_id", 4, 4, 0, None),
        (day("2023-01-01"), "provider_slug", 4, 1, 2, 4),
    ]


def test_unknown_user_quarantine_records_reason(spark, sources):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED"), make_event(0), make_event(0, user=2)],
        fact_transaction=[make_purchase(1, user_id) for user_id in (1, 2, 3, None)],
    )
    assert collect_sorted_rows(
        unknown_user_quarantine(spark, source_dir), "user_id", "reason"
    ) == [
        (2, "untyped_user"),
        (3, "absent_user"),
        (None, "null_user"),
    ]


def test_intervals_sharing_an_endpoint_overlap_and_invalid_intervals_have_no_owner(
    spark, sources
):
    intervals = [
        *(span(1, 1, moment(0), moment(1)), span(1, 2, moment(1), moment(2))),
        *(
            span(2, 1, moment(0), moment(1)),
            span(2, 1, moment(0), moment(1)),
            span(2, 2, moment(2), moment(3)),
        ),
        *(span(3, 1, moment(1), moment(0)), span(3, 1, moment(1), None)),
    ]
    audit_df = ownership.ownership_history_audit(
        spark, sources(dim_loyalty_card_active_scd=intervals)
    )
    assert collect_sorted_rows(
        audit_df,
        "loyalty_card_id",
        "spans",
        "invalid_spans",
        "owners",
        "peak_owners",
        "gaps",
    ) == [
        (1, 2, 0, 2, 2, 0),
        (2, 2, 0, 2, 1, 1),
        (3, 2, 2, 0, 0, 0),
    ]


def test_ownership_interval_bounds_are_inclusive(spark, sources):
    event_times = [
        moment(0) - ONE_MICROSECOND,
        moment(0),
        moment(1),
        moment(1) + ONE_MICROSECOND,
    ]
    source_dir = sources(
        dim_loyalty_card_active_scd=[
            span(1, 1, moment(0), moment(1)),
            span(1, 2, moment(1), moment(2)),
        ],
        fact_transaction=[
            make_purchase(0, event_date_time=event_time) for event_time in event_times
        ],
    )
    result_df = ownership.transaction_owner_check(spark, source_dir)
    assert collect_sorted_rows(
        result_df, "event_id", "owners", "owner_user_id", "verdict"
    ) == [
        (1, 0, None, "no_owner"),
        (2, 1, 1, "owner"),
        (3, 2, 2, "owner"),
        (4, 1, 2, "other"),
    ]


def test_reconciliation_reports_spend_dropped_for_unknown_users_and_duplicated_by_brand_fanout(
    spark, sources
):
    source_dir = sources(
        fact_user=[
            make_event(0, "CREATED"),
            make_event(0, "CREATED", user=2),
            make_event(0, "REFRESH", user=2, brand="B"),
        ],
        fact_transaction=[
            make_purchase(0),
            make_purchase(1, user=2, amount=7),
            make_purchase(2, user=3, amount=5),
        ],
    )
    assert collect_sorted_rows(spend_reconciliation(spark, source_dir)) == [
        (date_from_offset(0), 1, 1, Decimal(10), Decimal(10), 0, 0, True),
        (date_from_offset(1), 1, 2, Decimal(7), Decimal(14), 0, Decimal(7), False),
        (date_from_offset(2), 1, 0, Decimal(5), 0, Decimal(5), 0, False),
    ]
