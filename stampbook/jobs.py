"""Registry of jobs that run outside the warehouse build. Each takes a SparkSession and the source directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stampbook.analytics import (
    accounts,
    api,
    cards,
    engagement,
    members,
    plans,
    sketches,
    spend,
    vouchers,
)
from stampbook.learning import (
    errors,
    forecast,
    lapse,
    recommendations,
    redemption,
    segments,
    unusual,
    voucher_effect,
)
from stampbook.models import calendar, staging
from stampbook.models.cards import card_state_history
from stampbook.privacy import erasure, export
from stampbook.quality import (
    consistency,
    data_tests,
    monitoring,
    ownership,
    quarantine,
    reconciliation,
)
from stampbook.streaming import api as live_api
from stampbook.streaming import cards as live_cards
from stampbook.streaming import transactions as live_transactions
from stampbook.streaming import users as live_users

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


REPORTS = _index_by_name(
    staging.stage_sources,
    calendar.calendar_extension,
    card_state_history,
    monitoring.column_profile,
    reconciliation.sale_total_reconciliation,
    reconciliation.spend_reconciliation,
    ownership.ownership_history_audit,
    ownership.transaction_owner_check,
    consistency.status_chain_audit,
    consistency.plan_name_variants,
    consistency.stale_accounts,
    members.user_profile,
    members.campaign_performance,
    members.member_rfm_scores,
    engagement.lifecycle_transitions,
    engagement.cohort_retention,
    engagement.rolling_active_users,
    engagement.purchaser_growth,
    engagement.onboarding_funnel,
    spend.financial_period_spend,
    spend.top_spenders,
    spend.double_tap_suspects,
    spend.unbacked_refunds,
    spend.revenue_share_restatement,
    cards.error_resolution_summary,
    cards.card_survival_curve,
    cards.status_recovery_odds,
    plans.plan_overlap,
    vouchers.voucher_redemption_summary,
    vouchers.vouchers_outstanding_daily,
    vouchers.voucher_spend_before_after,
    vouchers.irregular_redemptions,
    api.api_latency_percentiles,
    api.api_slow_spells,
    sketches.approx_api_percentiles,
    sketches.approx_heavy_cards,
    sketches.approx_merchant_overlap,
    accounts.linked_accounts,
    accounts.internal_account_reach,
    lapse.lapse_risk_model,
    errors.error_resolution_model,
    redemption.voucher_redemption_model,
    segments.member_segments,
    recommendations.plan_recommendations,
    forecast.merchant_volume_forecast,
    unusual.unusual_transaction_scores,
    voucher_effect.voucher_causal_effect,
)
"""Jobs that only return a DataFrame."""

MAINTENANCE_JOBS = _index_by_name(
    data_tests.source_tests,
    data_tests.build_and_test_marts,
    monitoring.load_freshness,
    monitoring.volume_anomalies,
    quarantine.unknown_user_quarantine,
    export.tenant_masked_export,
    erasure.deleted_user_erasure,
    sketches.approx_active_members,
)
"""Jobs that maintain their own warehouse tables."""

STREAMS = _index_by_name(
    live_users.stream_daily_registrations,
    live_users.stream_dormancy_alerts,
    live_users.stream_user_sessions,
    live_cards.stream_card_current_status,
    live_cards.stream_request_outcomes,
    live_transactions.stream_transactions_enriched,
    live_api.stream_api_latency_windows,
)
"""Jobs that read the sources as streams."""
