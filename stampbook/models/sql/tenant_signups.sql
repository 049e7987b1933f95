SELECT * FROM fact_user WHERE event_type = 'CREATED' AND channel = 'BANK_A'
