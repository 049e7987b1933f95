WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(event_date_time))::DATE AS cohort_month
    FROM fact_user WHERE event_type = 'CREATED' GROUP BY user_id
), followed AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2023-12-01', INTERVAL 1 MONTH)) AS month FROM cohorts
), active AS (
    SELECT DISTINCT user_id, date_trunc('month', event_date_time) AS month, true AS bought FROM fact_transaction
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS cohort_users,
       count(bought) AS active_users, count(bought) / count(*) AS retention
FROM followed LEFT JOIN active USING (user_id, month)
GROUP BY ALL
