WITH last_changes AS (
    SELECT DISTINCT ON (user_id) user_id, event_type = 'DELETED' AS gone
    FROM fact_user WHERE event_type IN ('CREATED', 'DELETED') ORDER BY user_id, event_date_time DESC, event_id DESC
)
SELECT event_id, updated_date_time, if(gone, NULL, user_id) AS user_id, if(gone, NULL, loyalty_id) AS loyalty_id,
       if(gone, NULL, loyalty_card_id) AS loyalty_card_id, if(gone, NULL, payment_account_id) AS payment_account_id,
       spend_amount, gone IS TRUE AS erased
FROM fact_transaction LEFT JOIN last_changes USING (user_id)
