-- uses: lifecycle_statuses
SELECT * EXCLUDE (loyalty_plan, loyalty_plan_company) FROM lifecycle_statuses WHERE loyalty_plan IS NULL
