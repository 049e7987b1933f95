SELECT DISTINCT ON (request.event_id)
       request.event_id AS request_event_id, request.user_id, request.loyalty_card_id,
       request.event_date_time AS request_time, coalesce(answer.event_type, 'TIMEOUT') AS outcome,
       answer.event_id AS outcome_event_id,
       epoch_us(answer.event_date_time) - epoch_us(request.event_date_time) AS wait_microseconds
FROM (SELECT * FROM fact_loyalty_card_add WHERE event_type = 'REQUEST') request
LEFT JOIN (SELECT * FROM fact_loyalty_card_add WHERE event_type IN ('FAILED', 'SUCCESS')) answer
    ON answer.user_id = request.user_id AND answer.loyalty_card_id = request.loyalty_card_id
    AND answer.event_date_time BETWEEN request.event_date_time AND request.event_date_time + INTERVAL 1 HOUR
ORDER BY request.event_id, answer.event_date_time, answer.event_id
