WITH active AS (
    SELECT user_id, event_date_time::DATE AS day FROM fact_user WHERE event_type = 'REFRESH'
    UNION SELECT user_id, event_date_time::DATE FROM fact_transaction WHERE user_id IS NOT NULL
)
SELECT user_id, day AS last_active_date, day + 30 AS dormant_date,
       lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_date
FROM active WHERE day <= DATE '2024-01-01'
QUALIFY dormant_date <= DATE '2024-01-01' AND (returned_date <= dormant_date) IS NOT TRUE
