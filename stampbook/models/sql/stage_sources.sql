-- uses: staged_user_events, staged_card_adds, staged_card_removals, staged_transactions
SELECT 'fact_user' AS source, count(*) AS rows_read,
       (SELECT count(*) FROM staged_user_events) AS rows_staged, 11 AS staged_columns
FROM fact_user
UNION ALL SELECT 'fact_loyalty_card_add', count(*), (SELECT count(*) FROM staged_card_adds), 16
FROM fact_loyalty_card_add
UNION ALL SELECT 'fact_loyalty_card_removed', count(*), (SELECT count(*) FROM staged_card_removals), 13
FROM fact_loyalty_card_removed
UNION ALL SELECT 'fact_transaction', count(*), (SELECT count(*) FROM staged_transactions), 16
FROM fact_transaction
UNION ALL SELECT 'fact_loyalty_card_status_change', count(*), count(*), 16
FROM fact_loyalty_card_status_change
UNION ALL SELECT 'fact_voucher', count(*), count(*), 12
FROM fact_voucher
UNION ALL SELECT 'fact_api_response_time', count(*), count(*), 6
FROM fact_api_response_time
UNION ALL SELECT 'dim_loyalty_card', count(*), count(*), 21
FROM dim_loyalty_card
UNION ALL SELECT 'dim_loyalty_card_active_scd', count(*), count(*), 6
FROM dim_loyalty_card_active_scd
UNION ALL SELECT 'dim_user', count(*), count(*), 10
FROM dim_user
UNION ALL SELECT 'dim_date', count(*), count(*), 36
FROM dim_date
UNION ALL SELECT 'status_lookup', count(*), count(*), 4
FROM status_lookup
