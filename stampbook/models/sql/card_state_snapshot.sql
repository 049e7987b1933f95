-- uses: card_journey_log, user_brands, report_days
WITH copies AS (
    SELECT add_journey, user_id, brand, loyalty_plan_name, loyalty_plan_company, event_date_time, event_type,
           lag(event_type) OVER w AS type_before, (lead(event_date_time) OVER w)::DATE - 2 AS last_day
    FROM card_journey_log JOIN user_brands USING (user_id) JOIN dim_loyalty_card USING (loyalty_card_id)
    WHERE loyalty_plan_name IS NOT NULL
    WINDOW w AS (PARTITION BY add_journey, loyalty_plan_name, user_id
                 ORDER BY event_date_time, event_id, event_type, brand)
), standing AS (
    SELECT *, add_journey || ' ' || event_type AS step FROM copies
    WHERE event_type IS DISTINCT FROM type_before AND (event_type <> 'REMOVED' OR type_before <> 'FAILED')
    QUALIFY rank() OVER (PARTITION BY add_journey, loyalty_plan_name, user_id ORDER BY event_date_time DESC) = 1
)
SELECT date, brand, loyalty_plan_name, loyalty_plan_company,
       count(*) FILTER (step = 'JOIN SUCCESS') AS join_success_state,
       count(*) FILTER (step = 'JOIN FAILED') AS join_failed_state,
       count(*) FILTER (step = 'JOIN REQUEST') AS join_pending_state,
       count(*) FILTER (step = 'JOIN REMOVED') AS join_removed_state,
       count(*) FILTER (step = 'LINK SUCCESS') AS link_success_state,
       count(*) FILTER (step = 'LINK FAILED') AS link_failed_state,
       count(*) FILTER (step = 'LINK REQUEST') AS link_pending_state,
       count(*) FILTER (step = 'LINK REMOVED') AS link_removed_state
FROM standing JOIN report_days ON date BETWEEN event_date_time::DATE AND coalesce(last_day, 'infinity')
WHERE event_type IN ('REQUEST', 'FAILED', 'SUCCESS', 'REMOVED')
GROUP BY ALL
