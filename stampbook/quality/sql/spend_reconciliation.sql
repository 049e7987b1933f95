-- uses: staged_user_events, user_brands, transactions_enriched
WITH amounts AS (
    SELECT event_date_time::DATE AS date, true AS in_source, spend_amount,
           EXISTS (SELECT 1 FROM staged_user_events WHERE user_id = t.user_id) AS known,
           (SELECT count(*) FROM user_brands WHERE user_id = t.user_id) AS brands
    FROM fact_transaction t
    UNION ALL SELECT date, false, spend_amount, NULL, NULL FROM transactions_enriched
)
SELECT date, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS mart_rows,
       coalesce(sum(spend_amount) FILTER (in_source), 0)::DECIMAL(28, 2) AS source_spend,
       coalesce(sum(spend_amount) FILTER (NOT in_source), 0)::DECIMAL(28, 2) AS mart_spend,
       coalesce(sum(spend_amount) FILTER (NOT known), 0)::DECIMAL(28, 2) AS dropped_spend,
       coalesce(sum(spend_amount * (brands - 1)) FILTER (brands > 1), 0)::DECIMAL(28, 2) AS copied_spend,
       source_rows = mart_rows AND source_spend = mart_spend AS balanced
FROM amounts
GROUP BY date
