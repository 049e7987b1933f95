-- uses: staged_card_adds, staged_card_removals, journeys
WITH adds AS (SELECT * FROM staged_card_adds JOIN journeys USING (auth_type))
SELECT add_journey, event_id, event_date_time, event_type, loyalty_card_id, channel, user_id FROM adds
UNION
SELECT add_journey, r.event_id, r.event_date_time, 'REMOVED', loyalty_card_id, channel, user_id
FROM staged_card_removals r JOIN adds USING (loyalty_card_id, channel, user_id)
