WITH traced AS (
    SELECT user_id, is_active, last_login,
           (SELECT event_type FROM fact_user WHERE user_id = u.user_id AND event_type IN ('CREATED', 'DELETED')
            ORDER BY event_date_time DESC, event_id DESC LIMIT 1) AS last_change,
           (SELECT max(event_date_time) FROM fact_user WHERE user_id = u.user_id AND event_type = 'REFRESH')
               AS last_visit
    FROM dim_user u
)
SELECT *, (is_active AND last_change = 'DELETED' OR NOT is_active AND last_change = 'CREATED') IS TRUE AS wrong_status,
       (last_visit::DATE > coalesce(last_login::DATE, '-infinity')) IS TRUE AS login_behind
FROM traced WHERE wrong_status OR login_behind
