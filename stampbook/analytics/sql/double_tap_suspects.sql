-- uses: purchases
SELECT event_id, lag(event_id) OVER w AS previous_event_id, loyalty_card_id, merchant_id, spend_amount,
       epoch_us(event_date_time) - epoch_us(lag(event_date_time) OVER w) AS gap_microseconds
FROM purchases
WHERE loyalty_card_id IS NOT NULL AND merchant_id IS NOT NULL AND spend_amount > 0
WINDOW w AS (PARTITION BY loyalty_card_id, merchant_id, spend_amount, spend_currency
             ORDER BY event_date_time, event_id)
QUALIFY gap_microseconds <= 120000000
