SELECT DISTINCT ON (event_id) * FROM fact_transaction ORDER BY event_id, updated_date_time DESC
