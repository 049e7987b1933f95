-- uses: plan_status_change
SELECT report_month, loyalty_plan, loyalty_plan_company, previous_status, current_status,
       count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY report_month, loyalty_plan, loyalty_plan_company, previous_status)
           AS share,
       avg(days_in_previous_status) AS mean_days_before
FROM (SELECT *, date_trunc('month', status_from_date)::DATE AS report_month FROM plan_status_change)
WHERE previous_status IS NOT NULL
GROUP BY report_month, loyalty_plan, loyalty_plan_company, previous_status, current_status
