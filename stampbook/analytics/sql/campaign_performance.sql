-- uses: purchases
WITH customers AS (
    SELECT marketing_code_id,
           EXISTS (FROM fact_loyalty_card_add WHERE user_id = u.user_id AND event_type = 'SUCCESS'
                   AND event_date_time >= date_joined AND event_date_time < date_joined + INTERVAL 90 DAY) AS has_added,
           (SELECT list(spend_amount) FROM purchases WHERE user_id = u.user_id AND spend_currency = 'GBP'
            AND event_date_time >= date_joined AND event_date_time < date_joined + INTERVAL 90 DAY) AS amounts
    FROM dim_user u
    WHERE (is_staff OR is_tester) IS NOT TRUE AND date_joined::DATE + 90 <= DATE '2024-01-01'
)
SELECT marketing_code_id, count(*) AS users, count(*) FILTER (has_added) AS card_holders,
       count(*) FILTER (list_max(amounts) > 0) AS purchasers,
       coalesce(sum(list_sum(amounts)), 0)::DECIMAL(28, 2) AS spend,
       spend::DOUBLE / users AS spend_per_user
FROM customers GROUP BY marketing_code_id
