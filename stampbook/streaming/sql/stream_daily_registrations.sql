SELECT event_date_time::DATE AS date, brand,
       count(DISTINCT event_id) FILTER (event_type = 'CREATED') AS daily_registrations,
       count(DISTINCT event_id) FILTER (event_type = 'DELETED') AS daily_deregistrations
FROM fact_user WHERE event_type IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
