-- uses: purchases
SELECT event_id, p.loyalty_card_id, p.user_id, count(DISTINCT s.user_id) AS owners,
       first(s.user_id ORDER BY valid_from DESC, s.user_id) AS owner_user_id,
       CASE WHEN owners = 0 THEN 'no_owner' WHEN bool_or(s.user_id = p.user_id) THEN 'owner' ELSE 'other' END AS verdict
FROM purchases p
LEFT JOIN (SELECT * FROM dim_loyalty_card_active_scd WHERE user_id IS NOT NULL) s
    ON s.loyalty_card_id = p.loyalty_card_id AND event_date_time BETWEEN valid_from AND valid_to
GROUP BY event_id, p.loyalty_card_id, p.user_id
