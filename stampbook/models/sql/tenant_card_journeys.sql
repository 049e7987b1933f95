-- uses: staged_card_adds, staged_card_removals, journeys, report_days
WITH events AS (
    SELECT event_date_time, user_id, brand, external_user_ref AS person, loyalty_card_id, event_type, auth_type,
           is_removal, min(event_id) AS event_id
    FROM (SELECT *, false AS is_removal FROM staged_card_adds
          UNION ALL BY NAME SELECT *, true AS is_removal, 'DELETE' AS event_type FROM staged_card_removals)
    WHERE channel = 'BANK_A'
    GROUP BY ALL
), kept AS (
    SELECT * REPLACE (if(is_removal, lag(auth_type) OVER w, auth_type) AS auth_type) FROM events
    WINDOW w AS (PARTITION BY person, loyalty_card_id ORDER BY event_date_time, is_removal, event_id)
    QUALIFY NOT is_removal OR lag(event_type) OVER w = 'SUCCESS'
), steps AS (
    SELECT person, brand, loyalty_plan_name, loyalty_plan_company, add_journey || ' ' || event_type AS step,
           event_date_time::DATE AS day, (lead(event_date_time) OVER w)::DATE AS next_day
    FROM kept JOIN dim_loyalty_card USING (loyalty_card_id) LEFT JOIN journeys USING (auth_type)
    WHERE loyalty_plan_name IS NOT NULL
    WINDOW w AS (PARTITION BY person, loyalty_plan_name ORDER BY event_date_time, is_removal, event_id)
), states AS (
    SELECT date, brand, loyalty_plan_name, loyalty_plan_company,
           count(*) FILTER (step = 'JOIN SUCCESS') AS join_success_state,
           count(*) FILTER (step = 'JOIN FAILED') AS join_failed_state,
           count(*) FILTER (step = 'JOIN REQUEST') AS join_pending_state,
           count(*) FILTER (step = 'JOIN DELETE') AS join_removed_state,
           count(*) FILTER (step = 'LINK SUCCESS') AS link_success_state,
           count(*) FILTER (step = 'LINK FAILED') AS link_failed_state,
           count(*) FILTER (step = 'LINK REQUEST') AS link_pending_state,
           count(*) FILTER (step = 'LINK DELETE') AS link_removed_state
    FROM steps JOIN report_days ON date >= day AND date < coalesce(next_day, 'infinity')
    GROUP BY ALL
), daily AS (
    SELECT date, brand, loyalty_plan_name, loyalty_plan_company,
           count(*) FILTER (step = 'JOIN REQUEST') AS join_request_pending,
           count(*) FILTER (step = 'JOIN FAILED') AS join_failed,
           count(*) FILTER (step = 'JOIN SUCCESS') AS join_successful,
           count(*) FILTER (step = 'JOIN DELETE') AS join_delete,
           count(*) FILTER (step = 'LINK REQUEST') AS link_request_pending,
           count(*) FILTER (step = 'LINK FAILED') AS link_failed,
           count(*) FILTER (step = 'LINK SUCCESS') AS link_successful,
           count(*) FILTER (step = 'LINK DELETE') AS link_delete,
           count(DISTINCT person) FILTER (step = 'JOIN REQUEST') AS join_request_pending_user,
           count(DISTINCT person) FILTER (step = 'JOIN FAILED') AS join_failed_user,
           count(DISTINCT person) FILTER (step = 'JOIN SUCCESS') AS join_successful_user,
           count(DISTINCT person) FILTER (step = 'JOIN DELETE') AS join_delete_user,
           count(DISTINCT person) FILTER (step = 'LINK REQUEST') AS link_request_pending_user,
           count(DISTINCT person) FILTER (step = 'LINK FAILED') AS link_failed_user,
           count(DISTINCT person) FILTER (step = 'LINK SUCCESS') AS link_successful_user,
           count(DISTINCT person) FILTER (step = 'LINK DELETE') AS link_delete_user
    FROM steps JOIN report_days ON date = day
    GROUP BY ALL
), paired AS (
    SELECT date, brand, loyalty_plan_name,
           coalesce(daily.loyalty_plan_company, states.loyalty_plan_company) AS loyalty_plan_company,
           coalesce(COLUMNS('^(join|link)_.*'), 0) AS '\0'
    FROM states FULL JOIN daily USING (date, brand, loyalty_plan_name)
)
SELECT *, join_success_state + link_success_state AS registered_users,
       join_removed_state + link_removed_state AS deregistered_users,
       join_successful + link_successful AS daily_registrations,
       join_delete + link_delete AS daily_deregistrations
FROM paired
