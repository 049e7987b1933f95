WITH cells AS (
    SELECT * FROM (SELECT date_trunc('month', inserted_date_time)::DATE AS load_month, COLUMNS(*)::VARCHAR
                   FROM fact_transaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_month))))
)
SELECT load_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (column_name IN ('transaction_id', 'provider_slug', 'loyalty_plan_name',
                                                   'spend_currency', 'loyalty_id', 'settlement_key')))::INT
           AS max_length
FROM cells
GROUP BY load_month, column_name
