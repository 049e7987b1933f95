-- uses: staged_user_events
SELECT * FROM fact_loyalty_card_add SEMI JOIN staged_user_events USING (user_id)
