-- uses: tenant_signups
WITH billed AS (
    SELECT date_trunc('month', t.event_date_time)::DATE AS report_month, provider_slug AS merchant, loyalty_id,
           t.inserted_date_time < report_month + INTERVAL 1 MONTH
               AND s.inserted_date_time < report_month + INTERVAL 1 MONTH AS on_time
    FROM fact_transaction t JOIN tenant_signups s USING (user_id)
)
SELECT report_month, merchant, count(DISTINCT loyalty_id) FILTER (on_time) AS members_at_close,
       count(DISTINCT loyalty_id) AS final_members, final_members - members_at_close AS late_members
FROM billed
GROUP BY report_month, merchant
