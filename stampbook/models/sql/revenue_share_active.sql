-- uses: tenant_signups
SELECT date_trunc('month', event_date_time)::DATE AS date, provider_slug AS merchant, 'BANK_A' AS channel,
       count(DISTINCT loyalty_id) AS active_user
FROM fact_transaction SEMI JOIN tenant_signups USING (user_id)
GROUP BY ALL
