"""Test the marts' business rules on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from stampbook import Settings
from stampbook.models import (
    api,
    calendar,
    cards,
    errors,
    finance,
    lifecycle,
    tenant,
    tenant_journeys,
    users,
    vouchers,
)
from stampbook.models.timeline import user_event_timeline
from stampbook.sources import tables
from tests.support import (
    assert_frames_equal,
    parse_timestamp,
    day,
    collect_sorted_rows,
    write_sources,
)

CARDS = [
    {
        "loyalty_card_id": 1,
        "loyalty_plan_name": "Beans",
        "loyalty_plan_company": "Cafe",
    },
    {"loyalty_card_id": 2, "loyalty_plan_name": "Miles", "loyalty_plan_company": "Air"},
]


def make_event(
    days: float, kind: str | None = None, user: int = 1, card: int = 1, **overrides
) -> dict:
    """Build a tenant event dated `days` days after 2023-01-01, usable in any event source."""
    return {
        "event_date_time": datetime(2023, 1, 1) + timedelta(days=days),
        "event_type": kind,
        "user_id": user,
        "external_user_ref": f"person-{user}",
        "loyalty_card_id": card,
        "loyalty_plan_name": "Beans",
        "auth_type": "JOIN",
        "channel": "BANK_A",
        "brand": "A",
        **overrides,
    }


def date_from_offset(days: int) -> date:
    return date(2023, 1, 1) + timedelta(days=days)


@pytest.fixture
def sources(tmp_path):
    return lambda **rows_by_source: write_sources(
        tmp_path / "sources", dim_loyalty_card=CARDS, **rows_by_source
    )


def test_create_event_is_kept_only_if_last_or_immediately_before_delete(spark, sources):
    histories = {
        1: ["CREATED", "REFRESH"],
        2: ["CREATED", "DELETED"],
        3: ["CREATED", "CREATED"],
        4: ["DELETED"],
    }
    events = [
        make_event(n, event_type, user)
        for user, event_types in histories.items()
        for n, event_type in enumerate(event_types)
    ]
    timeline_df = user_event_timeline(spark, sources(fact_user=events))
    assert collect_sorted_rows(timeline_df, "user_id", "event") == [
        (1, "REFRESH"),
        (2, "CREATE"),
        (2, "DELETE"),
        (3, "CREATE"),
    ]


def test_visit_fans_out_to_plans_registered_strictly_earlier(spark, sources):
    source_dir = sources(
        fact_user=[make_event(days, "REFRESH") for days in (1, 2, 5)],
        fact_loyalty_card_add=[
            make_event(1, "SUCCESS"),
            make_event(3, "SUCCESS", card=2),
        ],
        fact_loyalty_card_removed=[make_event(4)],
    )
    visits_df = user_event_timeline(spark, source_dir).filter("event = 'REFRESH'")
    actual = [
        (event_time.date(), plan)
        for event_time, plan in collect_sorted_rows(
            visits_df, "event_date_time", "loyalty_plan"
        )
    ]
    assert actual == [
        (date_from_offset(1), None),
        (date_from_offset(2), "Beans"),
        (date_from_offset(5), "Beans"),
        (date_from_offset(5), "Miles"),
    ]


def test_user_stays_active_across_30_day_gap_but_not_31(spark, sources):
    source_dir = sources(
        fact_user=[
            make_event(0, "CREATED", 1),
            make_event(0, "CREATED", 2),
            make_event(11, "REFRESH", 3),
        ],
        fact_transaction=[
            make_event(1, user=1),
            make_event(31, user=1),
            make_event(1, user=2),
            make_event(32, user=2),
            make_event(1, user=3),
        ],
    )
    changes_df = lifecycle.user_status_change(
        spark, source_dir, settings=Settings(today=date_from_offset(61))
    )
    assert collect_sorted_rows(
        changes_df,
        "user_id",
        "status_from_date",
        "current_status",
        "days_in_current_status",
    ) == [
        (1, date_from_offset(0), "REGISTRATION", 1),
        (1, date_from_offset(1), "ACTIVE", 60),
        (1, date_from_offset(61), "DORMANT", 0),
        (2, date_from_offset(0), "REGISTRATION", 1),
        (2, date_from_offset(1), "ACTIVE", 30),
        (2, date_from_offset(31), "DORMANT", 1),
        (2, date_from_offset(32), "ACTIVE", 29),
        (3, date_from_offset(1), "ACTIVE", 30),
        (3, date_from_offset(31), "INACTIVE", 10),
        (3, date_from_offset(41), "DORMANT", 20),
    ]


def test_events_after_removal_are_ignored_until_reregistration(
    spark, sources, warehouse
):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED")],
        fact_loyalty_card_add=[make_event(0, "SUCCESS"), make_event(4, "SUCCESS")],
        fact_loyalty_card_removed=[make_event(2)],
        fact_transaction=[make_event(1), make_event(3)],
    )
    job_kwargs = {
        "settings": Settings(today=date_from_offset(4)),
        "warehouse": warehouse,
    }
    snapshot_df = lifecycle.plan_status_snapshot(spark, source_dir, **job_kwargs)
    assert collect_sorted_rows(
        snapshot_df, "date", "active_state", "inactive_state", "deregistered_users"
    ) == [
        (date_from_offset(0), 0, 1, 0),
        (date_from_offset(1), 1, 0, 0),
        (date_from_offset(2), 0, 0, 1),
        (date_from_offset(3), 0, 0, 1),
        (date_from_offset(4), 0, 1, 0),
    ]
    daily_df = lifecycle.plan_daily_registrations(spark, source_dir, **job_kwargs)
    assert [(row[0], *row[-2:]) for row in collect_sorted_rows(daily_df)] == [
        (date_from_offset(0), 1, 0),
        (date_from_offset(2), 0, 1),
        (date_from_offset(4), 1, 0),
    ]


def test_removal_counts_once_per_add_event_and_only_latest_state_is_reported(
    spark, sources
):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED")],
        fact_loyalty_card_add=[make_event(0, "REQUEST"), make_event(1, "SUCCESS")],
        fact_loyalty_card_removed=[make_event(3)],
    )
    combined_df = cards.card_counts_combined(
        spark, source_dir, settings=Settings(today=date_from_offset(4))
    )
    count_columns = [
        "requested_joins",
        "successful_joins",
        "deleted_joins",
        "join_success_state",
        "join_deleted_state",
    ]
    assert collect_sorted_rows(combined_df, "date", *count_columns) == [
        (date_from_offset(0), 1, 0, 0, 0, 0),
        (date_from_offset(1), 0, 1, 0, 0, 0),
        (date_from_offset(3), 0, 0, 2, 0, 1),
        (date_from_offset(4), 0, 0, 0, 0, 1),
    ]


def test_error_durations_count_unit_boundaries_and_per_brand_rows_are_consecutive(
    spark, sources
):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED"), make_event(1, "REFRESH", brand="B")],
        status_lookup=[
            {"code": 20, "status_type": "Success"},
            {"code": 710, "status_type": "Error"},
        ],
        fact_loyalty_card_status_change=[
            make_event(
                0,
                to_status_id=710,
                event_date_time=parse_timestamp("2023-03-12 01:59:59"),
            ),
            make_event(
                0,
                to_status_id=20,
                event_date_time=parse_timestamp("2023-03-12 02:00:01"),
            ),
        ],
    )
    columns = [
        "brand",
        "repeated_status",
        "to_resolved",
        "is_resolved",
        "timediff_hours",
        "timediff_seconds",
    ]
    assert collect_sorted_rows(errors.card_errors(spark, source_dir), *columns) == [
        ("A", False, False, True, 0, 0),
        ("B", True, True, True, 1, 2),
    ]


def test_success_ends_attempt_sequence(spark, sources):
    histories = {
        1: ["REQUEST", "FAILED", "SUCCESS", "FAILED"],
        2: ["REQUEST"],
        3: ["SUCCESS"],
    }
    card_adds = [
        make_event(n, event_type, user)
        for user, event_types in histories.items()
        for n, event_type in enumerate(event_types)
    ]
    source_dir = sources(
        fact_user=[make_event(0, "CREATED", user) for user in histories],
        fact_loyalty_card_add=card_adds,
    )
    funnel_df = tenant_journeys.attempt_funnel(spark, source_dir)
    assert collect_sorted_rows(
        funnel_df, "attempt", "successes", "end_state", "total"
    ) == [(0, 0, 1, 4), (1, 1, 1, 3), (2, 1, 0, 1)]


def test_removal_is_a_journey_step_only_immediately_after_success(spark, sources):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED", user) for user in (1, 2)],
        fact_loyalty_card_add=[
            make_event(0, "SUCCESS", auth_type="AUTH"),
            make_event(0, "FAILED", user=2),
        ],
        fact_loyalty_card_removed=[make_event(1), make_event(1, user=2)],
    )
    report_df = tenant_journeys.tenant_card_journeys(
        spark, source_dir, settings=Settings(today=date_from_offset(1))
    )
    columns = [
        "date",
        "link_success_state",
        "link_removed_state",
        "join_failed_state",
        "daily_deregistrations",
    ]
    assert collect_sorted_rows(report_df, *columns) == [
        (date_from_offset(0), 1, 0, 1, 0),
        (date_from_offset(1), 0, 1, 1, 1),
    ]


def test_user_with_two_plans_counts_as_one_cardholder(spark, sources):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED")],
        fact_loyalty_card_add=[
            make_event(0, "SUCCESS"),
            make_event(1, "SUCCESS", card=2),
        ],
        fact_loyalty_card_removed=[make_event(2), make_event(3, card=2)],
    )
    assert collect_sorted_rows(tenant.tenant_users_with_cards(spark, source_dir)) == [
        (date_from_offset(n), "A", 1) for n in range(3)
    ]
    assert collect_sorted_rows(
        users.users_with_card_running(spark, source_dir),
        "date",
        "brand",
        "total_lc_users_count",
    ) == [
        (date_from_offset(0), "A", 1),
        (date_from_offset(1), None, 0),
        (date_from_offset(2), None, 0),
        (date_from_offset(3), "A", 0),
    ]


def test_voucher_is_split_and_masked_when_card_owner_changes(spark, sources):
    common_fields = {"loyalty_card_id": 1, "channel": "APP_B"}
    # The voucher code is synthetic test data.
    voucher = {
        "voucher_code": "abc",
        "date_issued": parse_timestamp("2023-01-05"),
        "date_redeemed": parse_timestamp("2023-02-05"),
    }
    source_dir = sources(
        fact_user=[make_event(0, "CREATED")],
        fact_voucher=[{"loyalty_card_id": 1, "time_to_redemption": 31, **voucher}],
        dim_loyalty_card_active_scd=[
            {
                **common_fields,
                "user_id": 1,
                "valid_from": parse_timestamp("2023-01-01"),
                "valid_to": parse_timestamp("2023-01-05"),
            },
            {
                **common_fields,
                "user_id": 2,
                "valid_from": parse_timestamp("2023-02-05"),
                "valid_to": parse_timestamp("9999-12-31"),
            },
        ],
    )
    columns = [
        "user_id",
        "channel",
        "voucher_code",
        "date_redeemed",
        "time_to_redemption",
    ]
    assert collect_sorted_rows(
        vouchers.voucher_masked(spark, source_dir), *columns
    ) == [
        (1, "A", "900150983cd24fb0d6963f7d28e17f72", None, None),
        (2, None, None, parse_timestamp("2023-02-05"), None),
    ]


def test_tenant_is_configurable(spark, sources):
    api_call = {
        "api_id": 1,
        "method": "GET",
        "path": "/",
        "channel": "API_C",
        "response_time": 20,
    }
    source_dir = sources(
        fact_user=[
            make_event(0, "CREATED", 1),
            make_event(0, "CREATED", 2, channel="BANK_C"),
        ],
        fact_transaction=[
            make_event(3, user=user, loyalty_id=f"member-{user}", provider_slug="cafe")
            for user in (1, 2, 2)
        ],
        fact_api_response_time=[
            {**api_call, "date_time": parse_timestamp("2023-01-01")},
            {**api_call, "date_time": parse_timestamp("2023-01-09")},
        ],
    )
    tenant_settings = Settings(
        today=date_from_offset(5), tenant_channel="BANK_C", tenant_api_channel="API_C"
    )
    assert collect_sorted_rows(
        finance.revenue_share_active(spark, source_dir, settings=tenant_settings)
    ) == [(date_from_offset(0), "cafe", "BANK_C", 1)]
    assert collect_sorted_rows(
        api.api_response_histogram(spark, source_dir, settings=tenant_settings)
    ) == [(date_from_offset(0), 20, 1), (None, 20, 1)]


def test_calendar_extension_matches_source_calendar(spark, small):
    calendar_df = tables.CALENDAR.read(spark, small)
    extension_df = calendar.build_calendar_extension(
        calendar_df.filter("date < '2022-01-01'"), through=day("2024-12-31")
    )
    assert_frames_equal(
        extension_df, calendar_df.filter("date BETWEEN '2022-01-01' AND '2024-12-31'")
    )
    assert calendar.build_calendar_extension(
        calendar_df, through=day("2022-01-01")
    ).isEmpty()
