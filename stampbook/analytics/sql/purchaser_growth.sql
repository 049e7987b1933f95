-- uses: purchases
WITH shoppers AS (
    SELECT provider_slug, user_id, list(DISTINCT date_trunc('month', event_date_time)::TIMESTAMP) AS months
    FROM purchases WHERE spend_amount > 0 AND provider_slug IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT provider_slug, month, month = list_min(months) AS is_first, list_contains(months, month) AS buys,
           list_contains(months, month - INTERVAL 1 MONTH) AS bought
    FROM shoppers, unnest(generate_series(list_min(months), TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS m (month)
)
SELECT month::DATE AS report_month, provider_slug, count(*) FILTER (buys) AS active_users,
       count(*) FILTER (is_first) AS new_users, count(*) FILTER (buys AND bought) AS retained_users,
       count(*) FILTER (NOT bought AND NOT is_first) AS returned_users, count(*) FILTER (NOT buys) AS lost_users
FROM followed WHERE buys OR bought
GROUP BY ALL
