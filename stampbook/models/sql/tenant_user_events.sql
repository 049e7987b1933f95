-- uses: tenant_card_changes
SELECT * EXCLUDE (day, next_day) FROM tenant_card_changes
UNION ALL
SELECT user_id, external_user_ref, brand, event_date_time, event_type, NULL, NULL
FROM fact_user WHERE channel = 'BANK_A' AND event_type <> 'REFRESH'
