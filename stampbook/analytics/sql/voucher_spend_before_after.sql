-- uses: purchases
SELECT v.loyalty_card_id, date_redeemed,
       count(*) FILTER (event_date_time < date_redeemed) AS transactions_before,
       count(*) FILTER (event_date_time >= date_redeemed) AS transactions_after,
       coalesce(sum(spend_amount) FILTER (event_date_time < date_redeemed), 0)::DECIMAL(28, 2) AS spend_before,
       coalesce(sum(spend_amount) FILTER (event_date_time >= date_redeemed), 0)::DECIMAL(28, 2) AS spend_after
FROM (SELECT DISTINCT loyalty_card_id, date_redeemed FROM fact_voucher WHERE date_redeemed IS NOT NULL) v
LEFT JOIN (SELECT * FROM purchases WHERE spend_currency = 'GBP' AND spend_amount IS NOT NULL) p
    ON p.loyalty_card_id = v.loyalty_card_id
    AND event_date_time >= date_redeemed - INTERVAL 30 DAY AND event_date_time < date_redeemed + INTERVAL 30 DAY
GROUP BY ALL
