-- uses: staged_card_adds, staged_card_removals
SELECT user_id, external_user_ref, brand, event_date_time, event, card.loyalty_plan_name, loyalty_plan_company,
       event_date_time::DATE AS day, coalesce((lead(event_date_time) OVER w)::DATE, 'infinity') AS next_day
FROM (SELECT *, 'LC_REGISTER' AS event FROM staged_card_adds WHERE event_type = 'SUCCESS'
      UNION ALL BY NAME SELECT *, 'LC_REMOVE' AS event FROM staged_card_removals)
LEFT JOIN dim_loyalty_card card USING (loyalty_card_id)
WHERE channel = 'BANK_A'
WINDOW w AS (PARTITION BY external_user_ref, card.loyalty_plan_name ORDER BY event_date_time, event, event_id)
