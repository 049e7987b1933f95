SELECT DISTINCT ON (user_id, loyalty_card_id)
       user_id, loyalty_card_id, event_id, to_status_id AS status_id, status_type, event_date_time AS status_time,
       max(event_date_time) FILTER (status_type = 'Success') OVER (PARTITION BY user_id, loyalty_card_id)
           AS last_success_time
FROM fact_loyalty_card_status_change LEFT JOIN status_lookup ON code = to_status_id
WHERE user_id IS NOT NULL AND loyalty_card_id IS NOT NULL
ORDER BY user_id, loyalty_card_id, event_date_time DESC, event_id DESC
