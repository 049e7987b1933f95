SELECT * FROM fact_user WHERE event_type IS NOT NULL
