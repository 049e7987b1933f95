-- uses: staged_card_adds
SELECT date_trunc('month', event_date_time)::TIMESTAMP AS report_month, channel, loyalty_plan_name,
       count(DISTINCT loyalty_card_id) AS joined_cards
FROM staged_card_adds WHERE channel = 'BANK_A' AND event_type = 'SUCCESS' AND auth_type IN ('JOIN', 'REGISTER')
GROUP BY ALL
