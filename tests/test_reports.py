"""Test report business rules on boundary cases small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from stampbook import Settings
from stampbook.analytics import api, cards, engagement, members, plans, spend, vouchers
from stampbook.models.cards import card_state_history
from stampbook.models.finance import revenue_share_users
from stampbook.models.tenant import tenant_plan_snapshot
from stampbook.quality import consistency
from stampbook.quality.reconciliation import sale_total_reconciliation
from tests.support import parse_timestamp, day, collect_sorted_rows, write_sources
from tests.test_models import CARDS, make_event, date_from_offset

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def sources(tmp_path):
    card_rows = [{**card, "loyalty_plan_id": card["loyalty_card_id"]} for card in CARDS]
    return lambda **rows_by_table: write_sources(
        tmp_path / "sources", dim_loyalty_card=card_rows, **rows_by_table
    )


def make_purchase(days: float, user: int = 1, amount: int = 10, **overrides) -> dict:
    return (
        make_event(days, user=user)
        | {"spend_amount": amount, "spend_currency": "GBP", "provider_slug": "shop"}
        | overrides
    )


def moment(days: float):
    return make_event(days)["event_date_time"]


def test_sale_reconciliation_flags_one_cent_mismatch_and_missing_header_or_lines(
    spark, sources
):
    totals = {1: 3.0, 2: 3.01, 3: 5.0, 4: 5.0, 5: float("nan")}
    lines = [(1, 1), (1, 1), (2, 1), (2, 1), (4, 99), (5, 1), (6, 1)]
    source_dir = sources(
        orders=[
            {"o_orderkey": order_key, "o_totalprice": total}
            for order_key, total in totals.items()
        ],
        lineitem=[
            {"l_orderkey": order_key, "l_partkey": part_key, "l_quantity": 1.0}
            for order_key, part_key in lines
        ],
        part=[{"p_partkey": 1, "p_retailprice": 1.499}],
    )
    assert collect_sorted_rows(sale_total_reconciliation(spark, source_dir)) == [
        (2, Decimal("3.01"), Decimal(3), "mismatch"),
        (3, Decimal(5), None, "no_lines"),
        (6, None, Decimal("1.5"), "no_header"),
    ]


def test_plan_member_is_deregistered_from_removal_date(spark, sources):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED", user) for user in (1, 2)],
        fact_loyalty_card_add=[make_event(0, "SUCCESS", user) for user in (1, 2, 3)],
        fact_loyalty_card_removed=[make_event(2), make_event(0, user=2)],
    )
    snapshot = tenant_plan_snapshot(spark, source_dir, Settings(date_from_offset(2)))
    assert [(row[0], *row[4:]) for row in collect_sorted_rows(snapshot)] == [
        (date_from_offset(0), 2, 1, 1, 1),
        (date_from_offset(1), 0, 0, 1, 1),
        (date_from_offset(2), 0, 1, 0, 2),
    ]


def test_revenue_share_bills_joined_cards_once_per_month_and_excludes_linked_cards(
    spark, sources
):
    card_adds = [make_event(days, "SUCCESS") for days in (0, 30.999, 31)]
    card_adds += [
        make_event(1, "SUCCESS", card=2, **overrides)
        for overrides in ({"auth_type": "AUTH"}, {"channel": "bank_a"}, {"user": 9})
    ]
    billed = revenue_share_users(
        spark,
        sources(fact_user=[make_event(0, "CREATED")], fact_loyalty_card_add=card_adds),
    )
    assert collect_sorted_rows(billed, "report_month", "joined_cards") == [
        (parse_timestamp("2023-01-01"), 1),
        (parse_timestamp("2023-02-01"), 1),
    ]


def test_card_state_history_reports_end_of_day_state(spark, sources):
    source_dir = sources(
        fact_user=[make_event(0, "CREATED")],
        fact_loyalty_card_add=[
            make_event(0, "REQUEST"),
            make_event(1.2, "FAILED"),
            make_event(1.5, "SUCCESS"),
        ],
        fact_loyalty_card_removed=[make_event(3)],
    )
    state_columns = [
        f"join_{state}_state" for state in ("pending", "failed", "success", "removed")
    ]
    assert collect_sorted_rows(
        card_state_history(spark, source_dir, Settings(date_from_offset(3))),
        "date",
        *state_columns,
    ) == [
        (date_from_offset(0), 1, 0, 0, 0),
        (date_from_offset(1), 0, 0, 1, 0),
        (date_from_offset(2), 0, 0, 1, 0),
        (date_from_offset(3), 0, 0, 0, 1),
    ]


def test_status_chain_audit_skips_first_transition(spark, sources):
    transitions = [(7, 1), (1, 2), (None, 3), (1, 3)]
    changes = [
        make_event(n, event_id=n, from_status_id=from_status, to_status_id=to_status)
        for n, (from_status, to_status) in enumerate(transitions)
    ]
    audit = consistency.status_chain_audit(
        spark, sources(fact_loyalty_card_status_change=[*changes, changes[1]])
    )
    assert collect_sorted_rows(audit) == [(date_from_offset(0), None, 3, 1, 1, 1)]


def test_plan_name_variants_are_classified_by_mismatch_type(spark, sources):
    card_adds = [
        make_event(0, loyalty_plan_name=name)
        for name in ("Beans", " BEANS", "Bean", None)
    ] + [make_event(0, card=9)]
    variants = consistency.plan_name_variants(
        spark, sources(fact_loyalty_card_add=card_adds)
    )
    assert collect_sorted_rows(variants, "name_as_sent", "kind", "share") == [
        (" BEANS", "formatting", 0.25),
        ("Bean", "other_name", 0.25),
        (None, "missing", 0.25),
    ]


def test_last_login_is_stale_only_with_activity_on_later_day(spark, sources):
    users = [
        {"user_id": user, "is_active": True, "last_login": moment(0)}
        for user in (1, 2, 3, 4)
    ]
    events = [
        make_event(0.999, "REFRESH"),
        make_event(1, "REFRESH", 2),
        make_event(0, "DELETED", 3),
    ]
    events += [make_event(0, "DELETED", 4), make_event(0, "CREATED", 4)]
    stale = consistency.stale_accounts(spark, sources(dim_user=users, fact_user=events))
    assert collect_sorted_rows(stale, "user_id", "wrong_status", "login_behind") == [
        (2, False, True),
        (3, True, False),
    ]


def test_campaign_uses_90_day_window_and_excludes_refund_only_purchasers(
    spark, sources
):
    users = [
        {"user_id": user, "marketing_code_id": 7, "date_joined": moment(user // 5)}
        for user in range(1, 6)
    ]
    source_dir = sources(
        dim_user=[
            *users,
            {
                "user_id": 6,
                "marketing_code_id": 7,
                "date_joined": moment(0),
                "is_staff": True,
            },
        ],
        fact_loyalty_card_add=[make_event(0, "SUCCESS"), make_event(90, "SUCCESS", 2)],
        fact_transaction=[
            make_purchase(89.999),
            make_purchase(90, 2),
            make_purchase(1, 3, -2),
            make_purchase(2, 5),
            make_purchase(2, 6),
        ],
    )
    assert collect_sorted_rows(
        members.campaign_performance(spark, source_dir, Settings(date_from_offset(90)))
    ) == [(7, 4, 1, 1, Decimal(8), 2.0)]


def test_purchaser_growth_counts_new_retained_churned_and_reactivated_ignoring_refunds(
    spark, sources
):
    rows = [
        make_purchase(0),
        make_purchase(31),
        make_purchase(30.999, 2),
        make_purchase(59, 2),
        make_purchase(40, 3, -5),
        make_purchase(90, 4),
    ]
    growth = engagement.purchaser_growth(
        spark, sources(fact_transaction=rows), Settings(day("2023-04-30"))
    )
    assert [(row[0].month, *row[2:]) for row in collect_sorted_rows(growth)] == [
        (1, 2, 2, 0, 0, 0),
        (2, 1, 0, 1, 0, 1),
        (3, 1, 0, 0, 1, 1),
    ]


def test_refund_is_unbacked_only_when_running_balance_is_negative(spark, sources):
    rows = [
        make_purchase(0),
        make_purchase(1, amount=-10),
        make_purchase(2, amount=-1),
        make_purchase(3, amount=-4),
        make_purchase(3, amount=5),
    ]
    rows.append(make_purchase(0.5, amount=-3, spend_currency="EUR"))
    unbacked = spend.unbacked_refunds(spark, sources(fact_transaction=rows))
    assert collect_sorted_rows(unbacked, "event_id", "balance") == [(3, -1), (6, -3)]


def test_irregular_redemptions_include_simultaneous_code_reuse_across_cards(
    spark, sources
):
    redemptions = [
        (1, "a", 1),
        (2, "b", 5),
        (2, "b", 5),
        (3, "c", 0.999),
        (4, "d", 5.001),
    ]
    redemptions += [(5, "a", 2), (6, "e", 3), (7, "e", 3)]
    validity_period = {"date_issued": moment(1), "expiry_date": moment(5)}
    rows = [
        validity_period
        | {"loyalty_card_id": card, "voucher_code": code, "date_redeemed": moment(days)}
        for card, code, days in redemptions
    ]
    result = vouchers.irregular_redemptions(spark, sources(fact_voucher=rows))
    assert collect_sorted_rows(
        result, "loyalty_card_id", "before_issue", "after_expiry", "code_reused"
    ) == [
        (3, True, False, False),
        (4, False, True, False),
        *((card, False, False, True) for card in (5, 6, 7)),
    ]


def test_voucher_is_outstanding_until_redemption_or_expiry_date(spark, sources):
    end_dates = [
        {"date_redeemed": moment(1.9)},
        {"expiry_date": moment(2)},
        {"date_redeemed": moment(3)},
    ]
    source_dir = sources(
        fact_voucher=[
            {"loyalty_card_id": 1, "date_issued": moment(0), **end} for end in end_dates
        ]
    )
    daily = vouchers.vouchers_outstanding_daily(
        spark, source_dir, Settings(date_from_offset(2))
    )
    assert collect_sorted_rows(daily, "date", "open_vouchers", "cards") == [
        (date_from_offset(0), 3, 1),
        (date_from_offset(1), 2, 1),
        (date_from_offset(2), 1, 1),
    ]
    summary = vouchers.voucher_redemption_summary(
        spark, source_dir, Settings(date_from_offset(2))
    )
    assert collect_sorted_rows(
        summary, "issued", "redeemed", "lapsed", "outstanding", "median_days"
    ) == [(3, 1, 1, 1, 1.0)]


def test_double_tap_is_detected_within_two_minutes_across_hour_boundary(spark, sources):
    start = parse_timestamp("2023-01-01 09:59")
    max_gap = timedelta(minutes=2)
    rows = [
        make_purchase(0, event_date_time=event_time, merchant_id=1)
        for event_time in (
            start,
            start + max_gap,
            start + 2 * max_gap + ONE_MICROSECOND,
        )
    ]
    suspects = spend.double_tap_suspects(spark, sources(fact_transaction=rows))
    assert collect_sorted_rows(
        suspects, "event_id", "previous_event_id", "gap_microseconds"
    ) == [(2, 1, 120_000_000)]


def test_top_spenders_ranks_by_corrected_amounts_and_breaks_ties_by_id(spark, sources):
    rows = [
        make_purchase(0, 3, 99),
        make_purchase(0, 3, 1, event_id=1, updated_date_time=moment(1)),
        make_purchase(0, 2),
        make_purchase(0),
    ]
    ranking = spend.top_spenders(spark, sources(fact_transaction=rows), places=2)
    assert collect_sorted_rows(ranking, "place", "user_id", "spend") == [
        (1, 1, 10),
        (2, 2, 10),
    ]


def test_purchaser_drops_out_of_weekly_rolling_window_after_seven_days(spark, sources):
    counts = engagement.rolling_active_users(
        spark, sources(fact_transaction=[make_purchase(0), make_purchase(0.5)])
    )
    expected = [(date_from_offset(n), int(n < 1), int(n < 7), 1) for n in range(30)]
    assert (
        collect_sorted_rows(counts, "date", "users_1d", "users_7d", "users_30d")
        == expected
    )


def test_cohort_retention_and_onboarding_funnel_step_order(spark, sources):
    card_adds = [
        make_event(0, "REQUEST"),
        make_event(0, "SUCCESS"),
        make_event(2, "REQUEST", 2),
        make_event(1, "SUCCESS", 2),
    ]
    source_dir = sources(
        fact_user=[make_event(0, "CREATED", user) for user in (1, 2)],
        fact_loyalty_card_add=card_adds,
        fact_transaction=[make_purchase(31), make_purchase(3, 2), make_purchase(40, 2)],
    )
    retention = engagement.cohort_retention(
        spark, source_dir, Settings(day("2023-04-30"))
    )
    assert collect_sorted_rows(retention, "months_since", "retention") == [
        (0, 0.5),
        (1, 1.0),
        (2, 0.0),
    ]
    assert collect_sorted_rows(engagement.onboarding_funnel(spark, source_dir)) == [
        (date_from_offset(0), "BANK_A", 2, 2, 1, 1, 31.0)
    ]


def test_rfm_scores_increase_with_percentile_rank(spark, sources):
    rows = [make_purchase(user, user, amount=10 - user) for user in range(1, 6)]
    scores = members.member_rfm_scores(spark, sources(fact_transaction=rows))
    expected = [(user, user, 1, 6 - user) for user in range(1, 6)]
    assert (
        collect_sorted_rows(
            scores, "user_id", "recency_score", "frequency_score", "spend_score"
        )
        == expected
    )


def test_survival_curve_censors_active_cards_at_report_date(spark, sources):
    source_dir = sources(
        fact_loyalty_card_add=[
            make_event(start, "SUCCESS", user)
            for user, start in enumerate([0, 0, 8, 9])
        ],
        fact_loyalty_card_removed=[make_event(2, user=0), make_event(5, user=1)],
    )
    curve = cards.card_survival_curve(spark, source_dir, Settings(date_from_offset(10)))
    assert collect_sorted_rows(curve) == [
        (1, 2, 3, 1, pytest.approx(2 / 3)),
        (1, 5, 1, 1, 0.0),
    ]


def test_plan_overlap_metrics_for_two_plans(spark, sources):
    memberships = [(1, 1), (1, 1), (1, 2), (2, 1), (3, 3)]
    card_adds = [
        make_event(0, "SUCCESS", user, loyalty_plan=plan) for user, plan in memberships
    ]
    assert collect_sorted_rows(
        plans.plan_overlap(spark, sources(fact_loyalty_card_add=card_adds))
    ) == [(1, 2, 2, 1, 1, 0.5, 1.5)]


def test_slow_period_requires_majority_of_slow_calls_per_hour(spark, sources):
    latencies = [(23, 1001), (24, 5000), (25, 1001), (25, 1000)]
    calls = [
        {
            "api_id": n,
            "channel": "API_A",
            "path": "/cards/12?x=1",
            "date_time": moment(hour / 24),
            "response_time": latency_ms,
        }
        for n, (hour, latency_ms) in enumerate(latencies)
    ]
    source_dir = sources(fact_api_response_time=calls)
    assert collect_sorted_rows(api.api_slow_spells(spark, source_dir)) == [
        ("API_A", moment(23 / 24), moment(25 / 24), 2, 2, 2, 5000)
    ]
    assert collect_sorted_rows(
        api.api_latency_percentiles(spark, source_dir),
        "endpoint",
        "calls",
        "p50",
        "p95",
    ) == [
        ("/cards/{id}", 1, 1001, 1001),
        ("/cards/{id}", 3, 1001, 5000),
    ]


def test_subtotals_count_distinct_users_and_exclude_staff_and_other_currencies(
    spark, sources
):
    purchases = [
        make_purchase(0),
        make_purchase(1, amount=-4),
        make_purchase(0, user=2),
        make_purchase(0, spend_currency="gbp"),
    ]
    source_dir = sources(
        dim_date=[
            {
                "date": date_from_offset(n),
                "financial_year": 2022,
                "financial_quarter": 3 + n,
            }
            for n in (0, 1)
        ],
        dim_user=[{"user_id": 2, "is_staff": True}],
        fact_transaction=purchases,
    )
    assert collect_sorted_rows(spend.financial_period_spend(spark, source_dir)) == [
        ("company", 2022, 3, "Cafe", 1, 1, 10, 0),
        ("company", 2022, 4, "Cafe", 1, 1, -4, -4),
        ("quarter", 2022, 3, None, 1, 1, 10, 0),
        ("quarter", 2022, 4, None, 1, 1, -4, -4),
        ("total", None, None, None, 2, 1, 6, -4),
        ("year", 2022, None, None, 2, 1, 6, -4),
    ]


def test_member_is_late_if_purchase_or_signup_is_not_loaded_before_month_close(
    spark, sources
):
    cutoff = parse_timestamp("2023-02-01")
    load_times = {
        1: (cutoff - ONE_MICROSECOND, cutoff - ONE_MICROSECOND),
        2: (moment(0), cutoff),
        3: (cutoff, moment(0)),
    }
    source_dir = sources(
        fact_user=[
            make_event(0, "CREATED", user, inserted_date_time=loaded_at)
            for user, (loaded_at, _) in load_times.items()
        ],
        fact_transaction=[
            make_purchase(0, user, loyalty_id=str(user), inserted_date_time=loaded_at)
            for user, (_, loaded_at) in load_times.items()
        ],
    )
    assert collect_sorted_rows(spend.revenue_share_restatement(spark, source_dir)) == [
        (date_from_offset(0), "shop", 1, 3, 2)
    ]


def test_latency_percentiles_use_nearest_rank_and_deduplicate_calls(spark, sources):
    base_call = {
        "date_time": moment(0),
        "method": "GET",
        "path": "/cards",
        "channel": "API_A",
    }
    calls = [
        base_call | {"api_id": n, "response_time": 10 * n}
        for n in [*range(1, 21), 20, 20]
    ]
    result = api.api_latency_percentiles(spark, sources(fact_api_response_time=calls))
    assert collect_sorted_rows(result, "calls", "p50", "p95", "p99") == [
        (20, 100, 190, 200)
    ]


def test_voucher_lapses_on_expiry_date_and_future_redemptions_are_ignored(
    spark, sources
):
    outcomes = [
        (moment(1), 20),
        (moment(4), 20),
        (None, 10),
        (None, 11),
        (moment(11), 20),
    ]
    base_voucher = {
        "loyalty_card_id": 1,
        "earn_type": "stamps",
        "date_issued": moment(0),
    }
    rows = [
        base_voucher | {"date_redeemed": redeemed_at, "expiry_date": moment(expiry_day)}
        for redeemed_at, expiry_day in outcomes
    ]
    summary = vouchers.voucher_redemption_summary(
        spark, sources(fact_voucher=rows), Settings(date_from_offset(10))
    )
    assert collect_sorted_rows(summary) == [
        (date_from_offset(0), 1, "stamps", 5, 2, 1, 2, 0.4, 2.5)
    ]
