-- uses: purchases
SELECT CASE grouping(financial_year, financial_quarter, loyalty_plan_company)
           WHEN 0 THEN 'company' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       financial_year, financial_quarter, loyalty_plan_company,
       count(*) AS transactions, count(DISTINCT user_id) AS users,
       coalesce(sum(spend_amount), 0)::DECIMAL(28, 2) AS net_spend,
       coalesce(sum(spend_amount) FILTER (spend_amount < 0), 0)::DECIMAL(28, 2) AS refunds
FROM purchases
JOIN dim_date ON date = event_date_time::DATE
LEFT JOIN dim_loyalty_card USING (loyalty_card_id)
LEFT JOIN dim_user USING (user_id)
WHERE spend_currency = 'GBP' AND (is_staff OR is_tester) IS NOT TRUE
GROUP BY ROLLUP (financial_year, financial_quarter, loyalty_plan_company)
HAVING count(*) > 0
