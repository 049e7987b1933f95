-- uses: user_daily_registrations, revenue_share_active, card_daily_events, tenant_plan_snapshot, voucher_attribution
WITH keyed(model, key) AS (
    SELECT 'user_daily_registrations', [date::VARCHAR, brand] FROM user_daily_registrations
    UNION ALL SELECT 'revenue_share_active', [date::VARCHAR, merchant] FROM revenue_share_active
    UNION ALL SELECT 'card_daily_events', [date::VARCHAR, brand, loyalty_plan_name, loyalty_plan_company]
    FROM card_daily_events
    UNION ALL SELECT 'tenant_plan_snapshot', [date::VARCHAR, brand, loyalty_plan_name, loyalty_plan_company]
    FROM tenant_plan_snapshot
    UNION ALL SELECT 'voucher_attribution', [loyalty_card_id::VARCHAR, user_id::VARCHAR, voucher_code]
    FROM voucher_attribution
), models AS (
    SELECT unnest(['user_daily_registrations', 'revenue_share_active', 'card_daily_events', 'tenant_plan_snapshot',
                   'voucher_attribution']) AS model
), results AS (
    SELECT model, unnest(['unique', 'not_null']) AS test, coalesce(sum(copies), 0)::BIGINT AS rows_tested,
           unnest([count(*) FILTER (copies > 1),
                   coalesce(sum(copies) FILTER (list_count(key) < len(key)), 0)::BIGINT]) AS failures
    FROM models LEFT JOIN (SELECT model, key, count(*) AS copies FROM keyed GROUP BY ALL) USING (model)
    GROUP BY model
)
SELECT *, failures = 0 AS passed FROM results
