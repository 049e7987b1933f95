-- uses: staged_card_adds
WITH steps AS (
    SELECT *, count(*) FILTER (event_type = 'SUCCESS') OVER w - (event_type = 'SUCCESS')::INT AS run
    FROM staged_card_adds WHERE channel = 'BANK_A' AND loyalty_plan_name NOT IN ('Plan 5', 'Plan 6')
    WINDOW w AS (PARTITION BY external_user_ref, loyalty_plan, auth_type ORDER BY event_date_time)
), runs AS (
    SELECT auth_type, loyalty_plan_name, count(*) FILTER (event_type IN ('FAILED', 'SUCCESS')) AS attempt,
           count(*) FILTER (event_type = 'SUCCESS') AS wins
    FROM steps GROUP BY external_user_ref, auth_type, loyalty_plan_name, run
), endings AS (
    SELECT attempt, auth_type, loyalty_plan_name,
           count(*) FILTER (wins = 1) AS successes, count(*) FILTER (wins = 0) AS end_state,
           (sum(count(*) FILTER (wins <= 1))
               OVER (PARTITION BY auth_type, loyalty_plan_name ORDER BY attempt DESC))::BIGINT AS total
    FROM runs GROUP BY attempt, auth_type, loyalty_plan_name
)
SELECT *, total - successes AS failures, successes / nullif(total, 0) AS success_rate,
       end_state / nullif(total, 0) AS drop_off_rate
FROM endings
