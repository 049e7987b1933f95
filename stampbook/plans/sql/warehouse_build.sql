-- uses: card_errors, card_counts_combined, card_daily_events, card_state_snapshot
-- uses: transactions_enriched, plan_daily_registrations, plan_status_snapshot, user_daily_registrations
-- uses: user_status_snapshot, users_with_card_running, voucher_masked, plan_status_change
-- uses: user_status_change, voucher_attribution, revenue_share_active, revenue_share_users
-- uses: api_response_histogram, tenant_card_journeys, attempt_funnel, tenant_plan_snapshot
-- uses: tenant_user_snapshot, tenant_users_with_cards
SELECT 'card_errors' AS model, 'dashboards_anon' AS schema_name, 'errors' AS table_name, count(*) AS row_count
FROM card_errors
UNION ALL SELECT 'card_counts_combined', 'dashboards_anon', 'lc_combined', count(*)
FROM card_counts_combined
UNION ALL SELECT 'card_daily_events', 'dashboards_anon', 'lc_joins_links', count(*)
FROM card_daily_events
UNION ALL SELECT 'card_state_snapshot', 'dashboards_anon', 'lc_joins_links_snapshot', count(*)
FROM card_state_snapshot
UNION ALL SELECT 'transactions_enriched', 'dashboards_anon', 'transactions', count(*)
FROM transactions_enriched
UNION ALL SELECT 'plan_daily_registrations', 'dashboards_anon', 'user_loyalty_plan_status', count(*)
FROM plan_daily_registrations
UNION ALL SELECT 'plan_status_snapshot', 'dashboards_anon', 'user_loyalty_plan_status_snapshot', count(*)
FROM plan_status_snapshot
UNION ALL SELECT 'user_daily_registrations', 'dashboards_anon', 'user_status', count(*)
FROM user_daily_registrations
UNION ALL SELECT 'user_status_snapshot', 'dashboards_anon', 'user_status_snapshot', count(*)
FROM user_status_snapshot
UNION ALL SELECT 'users_with_card_running', 'dashboards_anon', 'user_with_lc', count(*)
FROM users_with_card_running
UNION ALL SELECT 'voucher_masked', 'dashboards_anon', 'voucher_anon', count(*)
FROM voucher_masked
UNION ALL SELECT 'plan_status_change', 'dashboards_non_anon', 'user_loyalty_plan_status', count(*)
FROM plan_status_change
UNION ALL SELECT 'user_status_change', 'dashboards_non_anon', 'user_status', count(*)
FROM user_status_change
UNION ALL SELECT 'voucher_attribution', 'dashboards_non_anon', 'voucher', count(*)
FROM voucher_attribution
UNION ALL SELECT 'revenue_share_active', 'finance', 'revenue_share_active', count(*)
FROM revenue_share_active
UNION ALL SELECT 'revenue_share_users', 'finance', 'revenue_share_users', count(*)
FROM revenue_share_users
UNION ALL SELECT 'api_response_histogram', 'tenant', 'api_response_times', count(*)
FROM api_response_histogram
UNION ALL SELECT 'tenant_card_journeys', 'tenant', 'lc_links_joins', count(*)
FROM tenant_card_journeys
UNION ALL SELECT 'attempt_funnel', 'tenant', 'user_funnel', count(*)
FROM attempt_funnel
UNION ALL SELECT 'tenant_plan_snapshot', 'tenant', 'user_loyalty_plan_snapshot', count(*)
FROM tenant_plan_snapshot
UNION ALL SELECT 'tenant_user_snapshot', 'tenant', 'user_snapshot', count(*)
FROM tenant_user_snapshot
UNION ALL SELECT 'tenant_users_with_cards', 'tenant', 'user_with_loyalty_cards', count(*)
FROM tenant_users_with_cards
