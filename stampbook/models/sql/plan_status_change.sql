-- uses: lifecycle_statuses
SELECT * FROM lifecycle_statuses WHERE loyalty_plan IS NOT NULL
