-- uses: card_errors
WITH causes AS (
    SELECT loyalty_plan_name, status_group, status_rollup, count(*) AS errors, count(DISTINCT user_id) AS users,
           count(*) FILTER (repeated_status) AS repeated, count(*) FILTER (is_final_state) AS still_open,
           avg(is_resolved::INT) AS resolved_share,
           list_sort(list(timediff_seconds) FILTER (timediff_seconds IS NOT NULL)) AS seconds
    FROM card_errors
    GROUP BY ALL
)
SELECT * EXCLUDE (seconds), seconds[(len(seconds) + 1) // 2] AS median_seconds,
       seconds[(9 * len(seconds) + 9) // 10] AS p90_seconds
FROM causes
