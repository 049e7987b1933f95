WITH held AS (
    SELECT user_id, 'person' AS kind, nullif(external_user_ref, '') AS value FROM fact_user
    UNION SELECT user_id, 'card', loyalty_card_id::VARCHAR FROM dim_loyalty_card_active_scd
    UNION SELECT user_id, 'account', payment_account_id::VARCHAR FROM fact_transaction
)
SELECT DISTINCT a.user_id, b.user_id AS neighbour, kind
FROM held a JOIN held b USING (kind, value) WHERE a.user_id <> b.user_id
