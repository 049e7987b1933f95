WITH judged AS (
    SELECT *, CASE WHEN date_redeemed < TIMESTAMP '2024-01-02' THEN 'redeemed'
                   WHEN expiry_date < TIMESTAMP '2024-01-02' THEN 'lapsed' ELSE 'outstanding' END AS fate
    FROM (SELECT DISTINCT * FROM fact_voucher) WHERE date_issued < TIMESTAMP '2024-01-02'
)
SELECT date_trunc('month', date_issued)::DATE AS issue_month, loyalty_plan_id, earn_type, count(*) AS issued,
       count(*) FILTER (fate = 'redeemed') AS redeemed, count(*) FILTER (fate = 'lapsed') AS lapsed,
       count(*) FILTER (fate = 'outstanding') AS outstanding, avg((fate = 'redeemed')::INT) AS redemption_rate,
       median(date_redeemed::DATE - date_issued::DATE) FILTER (fate = 'redeemed') AS median_days
FROM judged LEFT JOIN dim_loyalty_card USING (loyalty_card_id)
GROUP BY ALL
