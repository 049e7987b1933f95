"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from stampbook.analytics import sketches
from tests.support import collect_sorted_rows, run_sql, write_sources


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write sources whose per-merchant user and card cardinality exceeds every sketch's capacity."""
    rng = random.Random(7)
    rows = []
    for i in range(400_000):
        merchant = i % 3
        user_id = rng.randrange(150_000) + 40_000 * merchant
        rows.append(
            {
                "provider_slug": f"shop-{merchant}",
                "user_id": user_id,
                "loyalty_id": f"member-{user_id}",
                "loyalty_card_id": (
                    -int(rng.paretovariate(0.6)) if i % 5 < 2 else user_id
                ),
                "event_date_time": datetime(2023, 1 + i % 7, 3),
                "api_id": i,
                "channel": "API_A",
                "date_time": datetime(2023, 12, 1 + merchant),
                "response_time": int(rng.lognormvariate(7, 1.5)),
            }
        )
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        fact_transaction=rows,
        fact_api_response_time=rows,
    )


@pytest.fixture(params=["tangled", "crowded", "empty"])
def sources(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_members(spark, sources, warehouse):
    query = """
        SELECT provider_slug, period, date_trunc(period, event_date_time)::DATE, count(DISTINCT loyalty_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM fact_transaction)
        WHERE provider_slug IS NOT NULL AND loyalty_id IS NOT NULL GROUP BY ALL
    """
    estimates = collect_sorted_rows(
        sketches.approx_active_members(spark, sources, warehouse)
    )
    for (*key, estimate), (*expected_key, exact_count) in zip(
        estimates, collect_sorted_rows(run_sql(query, sources)), strict=True
    ):
        assert key == expected_key and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )
    sketches_df = warehouse.table("summaries", "active_members").read()
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_sorted_rows(sketches_df, "sketch")
    )


def test_api_percentiles(spark, sources):
    query = """
        SELECT channel, date_time::DATE AS date, list_sort(list(response_time)) FROM fact_api_response_time
        WHERE channel IS NOT NULL AND response_time IS NOT NULL GROUP BY GROUPING SETS ((channel, date), (channel))
    """
    estimates = collect_sorted_rows(sketches.approx_api_percentiles(spark, sources))
    for estimate, (channel, date, response_times) in zip(
        estimates, collect_sorted_rows(run_sql(query, sources)), strict=True
    ):
        count = len(response_times)
        assert estimate[:3] == (channel, date, count)
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert response_times[min_rank - 1] <= value <= response_times[max_rank - 1]


def test_heavy_cards(spark, sources):
    query = """
        SELECT provider_slug, loyalty_card_id, (sum(count(*)) OVER (PARTITION BY provider_slug))::BIGINT, count(*)
        FROM fact_transaction WHERE provider_slug IS NOT NULL AND loyalty_card_id IS NOT NULL
        GROUP BY provider_slug, loyalty_card_id
    """
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(sketches.approx_heavy_cards(spark, sources))
    }
    for merchant, card_id, merchant_total, exact_count in collect_sorted_rows(
        run_sql(query, sources)
    ):
        estimate = estimates.pop((merchant, card_id, merchant_total), None)
        if estimate is None:
            assert exact_count < 0.01 * merchant_total
        else:
            assert exact_count >= 0.005 * merchant_total >= abs(estimate - exact_count)
    assert not estimates


def test_merchant_overlap(spark, sources):
    users_by_merchant = defaultdict(set)
    for merchant, user_id in collect_sorted_rows(
        run_sql("SELECT DISTINCT provider_slug, user_id FROM fact_transaction", sources)
    ):
        if merchant is not None and user_id is not None:
            users_by_merchant[merchant].add(user_id)
    estimates = collect_sorted_rows(sketches.approx_merchant_overlap(spark, sources))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(users_by_merchant), 2)
    )
    for a, b, approx_intersection, approx_union in estimates:
        exact_union = len(users_by_merchant[a] | users_by_merchant[b])
        assert abs(approx_union - exact_union) <= max(0.05 * exact_union, 2)
        assert abs(
            approx_intersection - len(users_by_merchant[a] & users_by_merchant[b])
        ) <= max(0.02 * exact_union, 2)
