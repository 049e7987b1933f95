-- uses: tenant_card_changes, report_days
WITH daily AS (
    SELECT date, brand, loyalty_plan_name, loyalty_plan_company,
           count(*) FILTER (event = 'LC_REGISTER') AS daily_registrations,
           count(*) FILTER (event = 'LC_REMOVE') AS daily_deregistrations
    FROM tenant_card_changes JOIN report_days ON date = day
    GROUP BY ALL
), states AS (
    SELECT date, brand, loyalty_plan_name, loyalty_plan_company,
           count(*) FILTER (event = 'LC_REGISTER') AS registered_users,
           count(*) FILTER (event = 'LC_REMOVE') AS deregistered_users
    FROM tenant_card_changes JOIN report_days ON date >= day AND date < next_day
    GROUP BY ALL
)
SELECT date, brand, loyalty_plan_name,
       coalesce(daily.loyalty_plan_company, states.loyalty_plan_company) AS loyalty_plan_company,
       coalesce(COLUMNS('.*regist.*'), 0) AS '\0'
FROM daily FULL JOIN states USING (date, brand, loyalty_plan_name)
WHERE loyalty_plan_name IS NOT NULL
