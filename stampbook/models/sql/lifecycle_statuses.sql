-- uses: user_event_timeline
-- Both lifecycles at once; that of the user as a whole has no plan.
WITH events AS (
    SELECT user_id, NULL AS loyalty_plan, NULL AS loyalty_plan_company, event_date_time AS moment, event, brand
    FROM user_event_timeline WHERE brand IS NOT NULL AND NOT starts_with(event, 'LC_')
    UNION ALL
    SELECT user_id, loyalty_plan, loyalty_plan_company, event_date_time, event, brand
    FROM user_event_timeline WHERE brand || loyalty_plan || loyalty_plan_company IS NOT NULL
), numbered AS (
    SELECT *, moment::DATE AS day, row_number() OVER (ORDER BY moment, event, brand) AS place FROM events
), surrounded AS (
    SELECT *,
           (max(day) FILTER (event = 'TRANSACT') OVER earlier >= day - 30) IS TRUE AS bought_before,
           (min(day) FILTER (event = 'TRANSACT') OVER later <= day + 30) IS TRUE AS buys_again,
           (min(day) FILTER (event = 'REFRESH') OVER later <= day + 30) IS TRUE AS visits_again
    FROM numbered
    WINDOW earlier AS (PARTITION BY user_id, loyalty_plan, loyalty_plan_company ORDER BY place),
           later AS (PARTITION BY user_id, loyalty_plan, loyalty_plan_company ORDER BY place DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), claimed AS (
    SELECT user_id, loyalty_plan, loyalty_plan_company, brand, moment,
           CASE WHEN event IN ('CREATE', 'LC_REGISTER') THEN 'REGISTRATION'
                WHEN event IN ('DELETE', 'LC_REMOVE') THEN 'REMOVED'
                ELSE if(bought_before, 'ACTIVE', 'INACTIVE') END AS status
    FROM surrounded
    UNION ALL
    SELECT user_id, loyalty_plan, loyalty_plan_company, brand, moment + INTERVAL 30 DAY,
           if(visits_again, 'INACTIVE', 'DORMANT')
    FROM surrounded WHERE event NOT IN ('DELETE', 'LC_REMOVE') AND NOT buys_again
), closing AS (
    SELECT *, moment::DATE AS day, row_number() OVER (ORDER BY moment, status DESC, brand) AS place
    FROM claimed WHERE moment < TIMESTAMP '2024-01-02'
    QUALIFY rank() OVER (PARTITION BY user_id, loyalty_plan, loyalty_plan_company, day ORDER BY moment DESC) = 1
), compared AS (
    SELECT *, if(status = 'REGISTRATION', NULL, last(status) OVER earlier) AS previous_status,
           if(status = 'REGISTRATION', day, max(day) FILTER (status = 'REGISTRATION') OVER earlier) AS joined,
           max(day) FILTER (status = 'REMOVED') OVER earlier AS removed
    FROM closing
    WINDOW earlier AS (PARTITION BY user_id, loyalty_plan, loyalty_plan_company ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, day AS status_from_date, lead(day) OVER w AS status_to_date,
       loyalty_plan, loyalty_plan_company, brand, status AS current_status,
       (lead(day, 1, DATE '2024-01-01') OVER w - day)::INT AS days_in_current_status, previous_status,
       if(previous_status IS NULL, NULL, day - lag(day) OVER w)::INT AS days_in_previous_status,
       (day - joined)::INT AS days_since_registration
FROM compared
WHERE status IS DISTINCT FROM previous_status AND (removed IS NULL OR joined > removed)
WINDOW w AS (PARTITION BY user_id, loyalty_plan, loyalty_plan_company ORDER BY place)
