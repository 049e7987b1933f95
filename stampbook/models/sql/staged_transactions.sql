-- uses: staged_user_events
SELECT * FROM fact_transaction SEMI JOIN staged_user_events USING (user_id)
