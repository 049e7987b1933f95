-- uses: lifecycle_counts
SELECT * FROM lifecycle_counts WHERE loyalty_plan IS NOT NULL
