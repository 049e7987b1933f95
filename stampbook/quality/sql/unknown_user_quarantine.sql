-- uses: source_events, staged_user_events
SELECT source, event_id, event_date_time, user_id,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN user_id IN (SELECT user_id FROM fact_user) THEN 'untyped_user' ELSE 'absent_user' END AS reason
FROM source_events ANTI JOIN staged_user_events USING (user_id)
WHERE source IN ('fact_loyalty_card_add', 'fact_loyalty_card_removed', 'fact_transaction')
