WITH linked AS (
    SELECT *, lag(to_status_id) OVER (PARTITION BY user_id, loyalty_card_id ORDER BY event_date_time, event_id) AS was
    FROM (SELECT DISTINCT * FROM fact_loyalty_card_status_change)
    WHERE user_id IS NOT NULL AND loyalty_card_id IS NOT NULL AND to_status_id IS NOT NULL
)
SELECT date_trunc('month', event_date_time)::DATE AS report_month, origin, count(*) AS changes,
       count(*) FILTER (from_status_id IS NULL) AS missing_start,
       count(*) FILTER (from_status_id <> was) AS wrong_start,
       count(*) FILTER (to_status_id = was) AS unchanged
FROM linked WHERE was IS NOT NULL
GROUP BY ALL
