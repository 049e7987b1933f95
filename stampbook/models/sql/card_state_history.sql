-- uses: card_journey_log, user_brands, report_days
WITH states AS (
    SELECT user_id, loyalty_plan_name, loyalty_plan_company, add_journey || ' ' || event_type AS step,
           event_date_time::DATE AS day, (lead(event_date_time) OVER w)::DATE AS next_day
    FROM card_journey_log JOIN dim_loyalty_card USING (loyalty_card_id)
    WHERE loyalty_plan_name IS NOT NULL AND event_type IN ('REQUEST', 'FAILED', 'SUCCESS', 'REMOVED')
    WINDOW w AS (PARTITION BY add_journey, loyalty_plan_name, user_id ORDER BY event_date_time, event_id, event_type)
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
FROM states JOIN user_brands USING (user_id) JOIN report_days ON date >= day AND date < coalesce(next_day, 'infinity')
GROUP BY ALL
