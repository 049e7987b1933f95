-- uses: purchases
WITH spenders AS (
    SELECT date_trunc('month', event_date_time)::DATE AS report_month, provider_slug, user_id,
           count(*) AS transactions, sum(spend_amount)::DECIMAL(28, 2) AS spend
    FROM purchases
    WHERE user_id IS NOT NULL AND provider_slug IS NOT NULL AND spend_amount IS NOT NULL AND spend_currency = 'GBP'
    GROUP BY ALL
)
SELECT report_month, provider_slug,
       (row_number() OVER (PARTITION BY report_month, provider_slug ORDER BY spend DESC, user_id))::INT AS place,
       user_id, transactions, spend
FROM spenders
QUALIFY place <= 10
