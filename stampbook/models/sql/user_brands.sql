-- uses: staged_user_events, staged_card_adds
SELECT DISTINCT user_id, brand
FROM (SELECT user_id, brand FROM staged_user_events UNION ALL SELECT user_id, brand FROM staged_card_adds)
WHERE brand <> ''
