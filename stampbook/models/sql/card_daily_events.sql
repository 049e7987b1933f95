-- uses: journeys, user_brands
WITH adds AS (
    SELECT * FROM fact_loyalty_card_add JOIN journeys USING (auth_type)
), steps AS (
    SELECT user_id, loyalty_card_id, event_date_time, add_journey || ' ' || event_type AS step
    FROM adds WHERE event_type IN ('REQUEST', 'FAILED', 'SUCCESS', 'DELETE')
    UNION ALL
    SELECT user_id, loyalty_card_id, r.event_date_time, add_journey || ' DELETE'
    FROM fact_loyalty_card_removed r JOIN adds USING (user_id, loyalty_card_id)
)
SELECT event_date_time::DATE AS date, brand, loyalty_plan_name, loyalty_plan_company,
       count(*) FILTER (step = 'JOIN REQUEST') AS join_request_pending,
       count(*) FILTER (step = 'JOIN FAILED') AS join_failed,
       count(*) FILTER (step = 'JOIN SUCCESS') AS join_successful,
       count(*) FILTER (step = 'JOIN DELETE') AS join_delete,
       count(*) FILTER (step = 'LINK REQUEST') AS link_request_pending,
       count(*) FILTER (step = 'LINK FAILED') AS link_failed,
       count(*) FILTER (step = 'LINK SUCCESS') AS link_successful,
       count(*) FILTER (step = 'LINK DELETE') AS link_delete
FROM steps JOIN user_brands USING (user_id) JOIN dim_loyalty_card USING (loyalty_card_id)
WHERE loyalty_plan_name IS NOT NULL
GROUP BY ALL
