-- uses: staged_user_events
SELECT event_date_time::DATE AS date, brand,
       count(*) FILTER (event_type = 'CREATED') AS daily_registrations,
       count(*) FILTER (event_type = 'DELETED') AS daily_deregistrations
FROM staged_user_events WHERE brand IS NOT NULL
GROUP BY ALL
