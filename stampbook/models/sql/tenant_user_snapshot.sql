-- uses: report_days
WITH changes AS (
    SELECT brand, event_type, event_date_time::DATE AS day,
           (lead(event_date_time) OVER (PARTITION BY external_user_ref ORDER BY event_date_time, event_id))::DATE
               AS next_day
    FROM fact_user WHERE channel = 'BANK_A' AND event_type IN ('CREATED', 'DELETED')
)
SELECT date, brand, count(*) FILTER (event_type = 'CREATED') AS registered_users,
       count(*) FILTER (event_type = 'DELETED') AS deregistered_users
FROM changes JOIN report_days ON date >= day AND date < coalesce(next_day, 'infinity')
GROUP BY ALL
