-- uses: plan_status_change
SELECT status_from_date AS date, brand, loyalty_plan, loyalty_plan_company,
       count(*) FILTER (current_status = 'REGISTRATION') AS daily_registrations,
       count(*) FILTER (current_status = 'REMOVED') AS daily_deregistrations
FROM plan_status_change WHERE current_status IN ('REGISTRATION', 'REMOVED')
GROUP BY ALL
