SELECT 'fact_user' AS source, event_id, event_date_time, inserted_date_time, user_id, NULL::BIGINT AS loyalty_card_id
FROM fact_user
UNION ALL SELECT 'fact_loyalty_card_add', event_id, event_date_time, inserted_date_time, user_id, loyalty_card_id
FROM fact_loyalty_card_add
UNION ALL SELECT 'fact_loyalty_card_removed', event_id, event_date_time, inserted_date_time, user_id, loyalty_card_id
FROM fact_loyalty_card_removed
UNION ALL
SELECT 'fact_loyalty_card_status_change', event_id, event_date_time, inserted_date_time, user_id, loyalty_card_id
FROM fact_loyalty_card_status_change
UNION ALL SELECT 'fact_transaction', event_id, event_date_time, inserted_date_time, user_id, loyalty_card_id
FROM fact_transaction
