WITH sent (source, loyalty_card_id, name_as_sent) AS (
    SELECT 'fact_loyalty_card_add', loyalty_card_id, loyalty_plan_name FROM fact_loyalty_card_add
    UNION ALL
    SELECT 'fact_loyalty_card_status_change', loyalty_card_id, loyalty_plan_name FROM fact_loyalty_card_status_change
    UNION ALL
    SELECT 'fact_transaction', loyalty_card_id, loyalty_plan_name FROM fact_transaction
), named AS (
    SELECT source, loyalty_plan_name, name_as_sent, count(*) OVER (PARTITION BY source, loyalty_plan_name) AS plan_rows
    FROM sent JOIN dim_loyalty_card USING (loyalty_card_id) WHERE loyalty_plan_name IS NOT NULL
)
SELECT source, loyalty_plan_name, name_as_sent,
       CASE WHEN name_as_sent IS NULL THEN 'missing'
            WHEN lower(trim(name_as_sent, ' ')) = lower(trim(loyalty_plan_name, ' ')) THEN 'formatting'
            ELSE 'other_name' END AS kind,
       count(*) AS row_count, count(*) / max(plan_rows) AS share
FROM named WHERE name_as_sent IS DISTINCT FROM loyalty_plan_name
GROUP BY ALL
