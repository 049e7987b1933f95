-- uses: lifecycle_counts
SELECT * EXCLUDE (loyalty_plan, loyalty_plan_company) FROM lifecycle_counts WHERE loyalty_plan IS NULL
