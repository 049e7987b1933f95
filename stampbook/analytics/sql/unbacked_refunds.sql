-- uses: purchases
SELECT r.event_id, r.event_date_time, loyalty_card_id, provider_slug, spend_currency, r.spend_amount,
       sum(p.spend_amount)::DECIMAL(28, 2) AS balance
FROM purchases r JOIN purchases p USING (loyalty_card_id, provider_slug, spend_currency)
WHERE r.spend_amount < 0 AND p.event_date_time <= r.event_date_time
GROUP BY ALL HAVING balance < 0
