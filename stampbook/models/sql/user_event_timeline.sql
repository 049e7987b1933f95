-- uses: staged_user_events, staged_card_adds, staged_card_removals, staged_transactions, user_brands
WITH account AS (
    SELECT user_id, event_date_time,
           CASE WHEN event_type = 'REFRESH' THEN 'REFRESH'
                WHEN event_type = 'CREATED' AND lead(event_type, 1, 'DELETED') OVER w = 'DELETED' THEN 'CREATE'
                WHEN event_type = 'DELETED' AND lag(event_type) OVER w = 'CREATED' THEN 'DELETE'
           END AS event
    FROM staged_user_events
    WINDOW w AS (PARTITION BY user_id ORDER BY event_date_time, event_id)
), happened AS (
    SELECT *, NULL::BIGINT AS loyalty_card_id FROM account WHERE event IS NOT NULL
    UNION ALL SELECT user_id, event_date_time, 'TRANSACT', loyalty_card_id FROM staged_transactions
    UNION ALL SELECT user_id, event_date_time, 'LC_REMOVE', loyalty_card_id FROM staged_card_removals
    UNION ALL SELECT user_id, event_date_time, 'LC_REGISTER', loyalty_card_id FROM staged_card_adds
    WHERE event_type = 'SUCCESS'
), described AS (
    SELECT user_id, event_date_time, event, loyalty_plan_name AS loyalty_plan, loyalty_plan_company, brand
    FROM happened LEFT JOIN dim_loyalty_card USING (loyalty_card_id) LEFT JOIN user_brands USING (user_id)
)
SELECT * FROM described WHERE event <> 'REFRESH'
UNION ALL
SELECT visit.user_id, visit.event_date_time, visit.event, held.loyalty_plan, held.loyalty_plan_company, visit.brand
FROM (SELECT * FROM described WHERE event = 'REFRESH') visit
LEFT JOIN (SELECT * FROM described WHERE event = 'LC_REGISTER') held
    ON held.user_id = visit.user_id AND held.brand = visit.brand AND held.event_date_time < visit.event_date_time
