-- uses: lifecycle_statuses, report_days
SELECT date, brand, loyalty_plan, loyalty_plan_company,
       count(*) FILTER (current_status = 'ACTIVE') AS active_state,
       count(*) FILTER (current_status IN ('INACTIVE', 'REGISTRATION')) AS inactive_state,
       count(*) FILTER (current_status = 'DORMANT' AND days_since_registration >= 30) AS dormant_state,
       count(*) FILTER (current_status <> 'REMOVED') AS registered_users,
       count(*) FILTER (current_status = 'REMOVED') AS deregistered_users
FROM lifecycle_statuses
JOIN report_days ON date >= status_from_date AND date < coalesce(status_to_date, 'infinity')
GROUP BY ALL
