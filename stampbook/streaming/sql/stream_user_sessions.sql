WITH events AS (
    SELECT 'account ' || event_type AS kind, event_id, user_id, event_date_time
    FROM fact_user WHERE event_type IS NOT NULL
    UNION SELECT 'add ' || event_type, event_id, user_id, event_date_time FROM fact_loyalty_card_add
    UNION SELECT 'removal', event_id, user_id, event_date_time FROM fact_loyalty_card_removed
), starts AS (
    SELECT user_id, event_date_time AS session_start FROM events GROUP BY user_id, event_date_time
    QUALIFY (lag(event_date_time) OVER (PARTITION BY user_id ORDER BY event_date_time)
             >= event_date_time - INTERVAL 30 MINUTE) IS NOT TRUE
)
SELECT e.user_id, session_start, max(event_date_time) AS session_end, count(*) AS events,
       count(*) FILTER (kind = 'account REFRESH') AS refreshes, count(*) FILTER (kind = 'add FAILED') AS failed_adds,
       count(*) FILTER (kind = 'add SUCCESS') AS successful_adds
FROM events e ASOF JOIN starts s ON e.user_id = s.user_id AND event_date_time >= session_start
WHERE e.user_id IS NOT NULL
GROUP BY ALL
