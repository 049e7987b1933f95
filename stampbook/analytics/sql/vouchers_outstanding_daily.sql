-- uses: report_days
SELECT date, loyalty_plan_id, count(*) AS open_vouchers, count(DISTINCT loyalty_card_id) AS cards
FROM (SELECT DISTINCT * FROM fact_voucher WHERE state IS DISTINCT FROM 'CANCELLED')
LEFT JOIN dim_loyalty_card USING (loyalty_card_id)
JOIN report_days ON date >= date_issued::DATE AND date < least(date_redeemed::DATE, expiry_date::DATE, 'infinity')
GROUP BY ALL
