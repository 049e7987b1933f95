"""Tests for the ML models: holdout accuracy, data leakage, and small or edge-case inputs."""

import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stampbook.learning.errors import error_resolution_model
from stampbook.learning.forecast import merchant_volume_forecast
from stampbook.learning.lapse import lapse_risk_model
from stampbook.learning.recommendations import plan_recommendations
from stampbook.learning.redemption import predict_redemptions, voucher_redemption_model
from stampbook.learning.segments import member_segments
from stampbook.learning.unusual import unusual_transaction_scores
from stampbook.learning.voucher_effect import voucher_causal_effect
from stampbook.sources import tables
from tests.support import (
    assert_frames_equal,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    write_sources,
)

CHURN_SQL = """
    SELECT user_id, (DATE '2023-12-01' - max(day) FILTER (day < '2023-12-01'))::INT AS days_since_last,
           NOT bool_or(day BETWEEN '2023-12-01' AND '2023-12-30') AS lapsed
    FROM (SELECT user_id, event_date_time::DATE AS day FROM fact_transaction WHERE user_id IS NOT NULL)
    GROUP BY user_id HAVING days_since_last <= 90
"""
CARD_ERRORS_SQL = """
    WITH events AS (SELECT DISTINCT * FROM fact_loyalty_card_status_change JOIN status_lookup ON code = to_status_id),
    errors AS (
        SELECT event_id, to_status_id AS status_id, event_date_time::DATE AS day, EXISTS (
            SELECT 1 FROM events WHERE user_id = e.user_id AND loyalty_card_id = e.loyalty_card_id
                AND status_type = 'Success' AND event_date_time > e.event_date_time
                AND event_date_time <= e.event_date_time + INTERVAL 168 HOUR) AS resolved
        FROM events e WHERE status_type = 'Error' AND user_id IS NOT NULL AND loyalty_card_id IS NOT NULL)
    SELECT event_id, status_id, resolved,
           coalesce(avg(resolved::INT) FILTER (day < '2023-06-24') OVER (PARTITION BY status_id), 0.5) AS baseline
    FROM errors QUALIFY day BETWEEN '2023-07-01' AND '2023-12-31'
"""
ISSUED_VOUCHERS_SQL = """
    WITH issues AS (
        SELECT loyalty_card_id, voucher_code, date_issued,
               bool_or(date_redeemed BETWEEN date_issued AND date_issued + INTERVAL 720 HOUR) IS TRUE AS redeemed
        FROM fact_voucher WHERE redemption_tracked AND voucher_code IS NOT NULL GROUP BY ALL)
    SELECT issues.*, coalesce(avg(redeemed::INT) FILTER (date_issued < '2023-06-01' AND loyalty_plan_id IS NOT NULL)
                              OVER (PARTITION BY loyalty_plan_id), 0.5) AS baseline
    FROM issues LEFT JOIN dim_loyalty_card USING (loyalty_card_id)
    QUALIFY date_issued::DATE BETWEEN '2023-07-01' AND '2023-11-30'
"""
MEMBERSHIPS_SQL = """
    SELECT user_id, loyalty_plan, min(event_date_time) < '2023-07-01' AS in_history FROM fact_loyalty_card_add
    WHERE event_type = 'SUCCESS' AND user_id IS NOT NULL AND loyalty_plan IS NOT NULL GROUP BY ALL
"""
DEDUPLICATED_PURCHASES_SQL = "(SELECT DISTINCT ON (event_id) * FROM fact_transaction ORDER BY event_id, updated_date_time DESC)"
USER_FEATURES_SQL = f"""
    SELECT user_id, (DATE '2024-01-01' - max(event_date_time)::DATE)::INT AS recency_days, count(*) AS transactions,
           count(DISTINCT provider_slug) AS merchants
    FROM {DEDUPLICATED_PURCHASES_SQL} WHERE user_id IS NOT NULL AND event_date_time < '2024-01-02' GROUP BY user_id
"""
DAILY_VOLUMES_SQL = f"""
    SELECT provider_slug, DATE '2023-12-01' + ahead::INT AS date,
           count(*) FILTER (event_date_time::DATE = DATE '2023-12-01' + ahead::INT) AS actual,
           count(*) FILTER (event_date_time::DATE = DATE '2023-11-24' + ahead::INT % 7) AS naive
    FROM (SELECT *, unnest(range(28)) AS ahead FROM {DEDUPLICATED_PURCHASES_SQL} WHERE provider_slug IS NOT NULL)
    GROUP BY ALL HAVING min(event_date_time) < '2023-12-01'
"""


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def copy_sources_before_cutoff(source_dir: str, cutoff: str, target_dir: Path) -> str:
    """Copy the source tables, filtering those with an event_date_time column to rows before the cutoff."""
    target_dir.mkdir()
    for path in Path(source_dir).glob("*.parquet"):
        if "event_date_time" in pq.read_schema(path).names:
            pq.write_table(
                pq.read_table(
                    path, filters=[("event_date_time", "<", parse_timestamp(cutoff))]
                ),
                target_dir / path.name,
            )
        else:
            shutil.copyfile(path, target_dir / path.name)
    return str(target_dir)


def test_lapse_risk_is_no_worse_than_recency_baseline(spark, large):
    result = lapse_risk_model(spark, large).toArrow()
    assert_frames_equal(result.drop("risk"), run_sql(CHURN_SQL, large))
    rows = result.to_pandas()
    assert compute_roc_auc(rows.risk, rows.lapsed) >= compute_roc_auc(
        rows.days_since_last, rows.lapsed
    )
    assert rows.risk.mean() == pytest.approx(rows.lapsed.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("job", "statement", "outcome"),
    [
        (error_resolution_model, CARD_ERRORS_SQL, "resolved"),
        (voucher_redemption_model, ISSUED_VOUCHERS_SQL, "redeemed"),
    ],
    ids=["errors", "vouchers"],
)
def test_auc_is_comparable_to_best_single_feature_baseline(
    spark, large, job, statement, outcome
):
    result = job(spark, large).toArrow()
    expected = run_sql(statement, large)
    assert_frames_equal(result.drop("probability"), expected.drop("baseline"))
    rows = result.to_pandas().merge(expected.to_pandas())
    assert (
        compute_roc_auc(rows.probability, rows[outcome])
        >= compute_roc_auc(rows.baseline, rows[outcome]) - 0.03
    )
    assert rows.probability.mean() == pytest.approx(rows[outcome].mean(), abs=0.1)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (lapse_risk_model, CHURN_SQL),
        (error_resolution_model, CARD_ERRORS_SQL),
        (voucher_redemption_model, ISSUED_VOUCHERS_SQL),
    ],
    ids=["lapses", "errors", "vouchers"],
)
def test_labels_match_reference_sql_on_dirty_data(spark, tangled, job, statement):
    result = job(spark, tangled).toArrow()
    *exact_columns, prediction_column = result.column_names
    assert_frames_equal(
        result.select(exact_columns), run_sql(statement, tangled).select(exact_columns)
    )
    assert all(0 <= value <= 1 for value in result[prediction_column].to_pylist())


@pytest.mark.parametrize(
    ("job", "cutoff", "key", "learned"),
    [
        (lapse_risk_model, "2023-12-01", ["user_id"], "risk"),
        (error_resolution_model, "2023-09-01", ["event_id"], "probability"),
        (merchant_volume_forecast, "2023-12-01", ["provider_slug", "date"], "forecast"),
        (
            plan_recommendations,
            "2023-07-01",
            ["user_id", "place", "loyalty_plan"],
            "score",
        ),
    ],
    ids=["lapses", "errors", "volumes", "plans"],
)
def test_future_events_do_not_leak_into_predictions(
    spark, medium, tmp_path, job, cutoff, key, learned
):
    cutoff_result = (
        job(spark, copy_sources_before_cutoff(medium, cutoff, tmp_path / "earlier"))
        .toPandas()
        .set_index(key)
    )
    full_result = job(spark, medium).toPandas().set_index(key)
    assert cutoff_result[learned].nunique() > 10
    np.testing.assert_allclose(
        cutoff_result[learned],
        full_result[learned].reindex(cutoff_result.index),
        atol=1e-6,
    )


def test_post_issue_data_does_not_leak_into_voucher_predictions(
    spark, medium, tmp_path
):
    cutoff = "2023-09-01"
    join_keys = ["loyalty_card_id", "voucher_code", "date_issued"]
    source_dir = copy_sources_before_cutoff(medium, cutoff, tmp_path / "earlier")
    cards, transactions = (
        source.read(spark, source_dir) for source in (tables.CARDS, tables.TRANSACTIONS)
    )
    vouchers = tables.VOUCHERS.read(spark, medium).where(
        F.least("date_issued", "date_redeemed") < cutoff
    )
    vouchers_at_cutoff = vouchers.withColumn(
        "date_redeemed", F.when(F.col("date_redeemed") < cutoff, F.col("date_redeemed"))
    )
    leak_free_vouchers = vouchers_at_cutoff.drop(
        "state", "time_to_redemption", "days_left_on_vouchers"
    )
    cutoff_result = predict_redemptions(
        leak_free_vouchers, cards, transactions, date(2023, 7, 1), date(2023, 8, 31)
    ).toPandas()
    joined = cutoff_result.merge(
        voucher_redemption_model(spark, medium).toPandas(), on=join_keys
    )
    assert len(joined) == len(cutoff_result) and joined.probability_x.nunique() > 10
    assert (joined.redeemed_x != joined.redeemed_y).any()
    np.testing.assert_allclose(joined.probability_x, joined.probability_y, atol=1e-6)


def test_risk_is_constant_with_insufficient_history(spark, tmp_path):
    purchases = [
        {"user_id": user, "event_date_time": datetime(2023, 11, user)}
        for user in (1, 15, 30)
    ]
    result = lapse_risk_model(
        spark, write_sources(tmp_path, fact_transaction=purchases)
    )
    assert collect_sorted_rows(result) == [
        (1, 30, True, 0.5),
        (15, 16, True, 0.5),
        (30, 1, True, 0.5),
    ]


def test_segments_have_low_within_cluster_variance(spark, medium):
    result = member_segments(spark, medium).toArrow()
    assert_frames_equal(result.drop("segment"), run_sql(USER_FEATURES_SQL, medium))
    rows = result.to_pandas()
    features = np.log1p(rows[["recency_days", "transactions", "merchants"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(rows.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert distances[rows.index, rows.segment].sum() <= 0.45 * (features**2).sum().sum()


@pytest.mark.parametrize("days", [[], [1], [1, 1, 1], [1, 1, 9]])
def test_members_with_identical_features_share_a_segment(spark, tmp_path, days):
    purchases = [
        {"user_id": user, "event_date_time": datetime(2023, 5, day)}
        for user, day in enumerate(days)
    ]
    result = collect_sorted_rows(
        member_segments(spark, write_sources(tmp_path, fact_transaction=purchases))
    )
    assert len(result) == len(days)
    assert (
        len({row[1:] for row in result})
        == len({row[-1] for row in result})
        == len(set(days))
    )


def test_recommendations_outperform_popularity_baseline(spark, large):
    memberships = run_sql(MEMBERSHIPS_SQL, large).to_pandas()
    history = memberships[memberships.in_history]
    holdout = memberships[~memberships.in_history]
    existing_plans = history.groupby("user_id").loyalty_plan.agg(set)
    popular_plans = (
        history.groupby("loyalty_plan")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    rows = (
        plan_recommendations(spark, large).toPandas().sort_values(["user_id", "place"])
    )
    recommended_plans = rows.groupby("user_id").loyalty_plan.agg(set)

    assert all(
        len(recommended_plans[user] - plans) == 3
        for user, plans in existing_plans.items()
    ) and len(rows) == 3 * len(existing_plans)
    assert (rows.groupby("user_id").score.diff().dropna() <= 0).all()
    added_plans = (
        holdout[holdout.user_id.isin(existing_plans.index)]
        .groupby("user_id")
        .loyalty_plan.agg(set)
    )
    hits = sum(
        bool(plans & recommended_plans[user]) for user, plans in added_plans.items()
    )
    baseline_hits = sum(
        bool(
            plans & set([p for p in popular_plans if p not in existing_plans[user]][:3])
        )
        for user, plans in added_plans.items()
    )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_include_unrelated_plans_until_candidates_are_exhausted(
    spark, tmp_path
):
    plans_by_user = {1: [10, 10, 20], 2: [10], 3: [30], 4: [None], None: [40]}
    add_events = [
        {
            "user_id": user,
            "loyalty_plan": plan,
            "event_type": "SUCCESS",
            "event_date_time": parse_timestamp("2023-01-05"),
        }
        for user, plans in plans_by_user.items()
        for plan in plans
    ]
    result = plan_recommendations(
        spark, write_sources(tmp_path, fact_loyalty_card_add=add_events)
    )
    expected = [(1, 1, 30), (2, 1, 20), (2, 2, 30), (3, 1, 10), (3, 2, 20)]
    assert collect_sorted_rows(result, "user_id", "place", "loyalty_plan") == expected


def test_forecast_outperforms_seasonal_naive_baseline(spark, large):
    result = merchant_volume_forecast(spark, large).toArrow()
    assert_frames_equal(result.drop("forecast"), run_sql(DAILY_VOLUMES_SQL, large))
    rows = result.to_pandas()
    assert (rows.forecast - rows.actual).abs().mean() <= 0.95 * (
        rows.naive - rows.actual
    ).abs().mean()


def test_forecast_is_finite_on_dirty_data(spark, tangled):
    result = merchant_volume_forecast(spark, tangled).toArrow()
    assert_frames_equal(result.drop("forecast"), run_sql(DAILY_VOLUMES_SQL, tangled))
    assert all(0 <= value < 1000 for value in result["forecast"].to_pylist())


def test_injected_anomalies_get_the_highest_scores(spark, tmp_path):
    rng = random.Random(3)

    def purchase(
        card: int, amount: float, hour: int = 12, store: int | None = None
    ) -> dict:
        return {
            "loyalty_card_id": card,
            "merchant_id": card % 2 if store is None else store,
            "spend_amount": Decimal(f"{amount * rng.uniform(0.8, 1.25):.2f}"),
            "event_date_time": datetime(2023, 1, 1, hour)
            + timedelta(days=rng.randrange(300)),
        }

    anomalies = [purchase(1, 900), purchase(2, 10, hour=3), purchase(3, 10, store=0)]
    normal_rows = [purchase(card, 10) for card in range(1, 20) for _ in range(60)]
    high_spend_rows = [purchase(20, 900) for _ in range(60)]
    incomplete_rows = [{"event_date_time": parse_timestamp("2023-06-01 12:00")}]
    source_dir = write_sources(
        tmp_path,
        fact_transaction=anomalies + normal_rows + high_spend_rows + incomplete_rows,
    )
    rows = unusual_transaction_scores(spark, source_dir).toPandas()

    assert len(rows) == 1204 and np.isfinite(rows.score).all()
    top_rows = rows.nlargest(3, "score")
    assert dict(zip(top_rows.event_id, top_rows.main_reason)) == {
        1: "amount",
        2: "time",
        3: "store",
    }


def test_voucher_effect_corrects_for_selection_bias(spark, tmp_path):
    rng = random.Random(5)
    true_effects = {0: 0, 1: 15}
    purchases = []
    vouchers = []
    cards = []
    ownership = []
    for card in range(3000):
        plan = card % 2
        baseline_spend = rng.choice([12, 45, 180])
        treated = rng.random() < baseline_spend / 250
        outcome = baseline_spend * rng.uniform(0.8, 1.2) + treated * true_effects[plan]
        for month, amount in [(4, baseline_spend), (5, outcome)]:
            spend = {"spend_amount": Decimal(f"{amount:.2f}"), "spend_currency": "GBP"}
            purchases.append(
                {
                    "loyalty_card_id": card,
                    "event_date_time": datetime(2023, month, 9),
                    **spend,
                }
            )
        if treated:
            vouchers.append(
                {"loyalty_card_id": card, "date_issued": parse_timestamp("2023-04-20")}
            )
        cards.append({"loyalty_card_id": card, "loyalty_plan_id": plan})
        ownership.append(
            {
                "loyalty_card_id": card,
                "valid_from": parse_timestamp("2023-01-01"),
                "valid_to": parse_timestamp(str(date.max)),
            }
        )
    source_dir = write_sources(
        tmp_path,
        fact_transaction=purchases,
        fact_voucher=vouchers,
        dim_loyalty_card=cards,
        dim_loyalty_card_active_scd=ownership,
    )

    plans = voucher_causal_effect(spark, source_dir).collect()
    assert len(plans) == 2
    for plan in plans:
        effect = true_effects[plan.loyalty_plan_id]
        assert plan.extra_spend == pytest.approx(effect, abs=3 * plan.standard_error)
        assert plan.standard_error < 2 and plan.naive_difference > effect + 50
