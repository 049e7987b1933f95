-- Going through text gives the decimal that a double stands for, not its binary value.
WITH headers AS (
    SELECT o_orderkey AS sale_id, true AS has_header,
           if(abs(o_totalprice) < 1e12, o_totalprice, NULL)::VARCHAR::DECIMAL(18, 2) AS sale_value
    FROM orders
), lines AS (
    SELECT l_orderkey AS sale_id, true AS has_lines,
           sum(if(abs(l_quantity) < 1e12, l_quantity, NULL)::VARCHAR::DECIMAL(19, 2)
               * if(abs(p_retailprice) < 1e12, p_retailprice, NULL)::VARCHAR::DECIMAL(19, 2)) AS line_total
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
    GROUP BY l_orderkey
)
SELECT sale_id, sale_value, line_total,
       CASE WHEN has_lines IS NULL THEN 'no_lines' WHEN has_header IS NULL THEN 'no_header'
            WHEN sale_value <> line_total THEN 'mismatch' END AS reason
FROM headers FULL JOIN lines USING (sale_id)
WHERE reason IS NOT NULL
