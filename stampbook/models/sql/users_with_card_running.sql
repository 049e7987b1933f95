-- uses: user_brands
WITH adds AS (
    SELECT user_id, event_date_time::DATE AS added,
           (SELECT max(r.event_date_time)::DATE FROM fact_loyalty_card_removed r
            WHERE r.user_id = a.user_id AND r.loyalty_card_id = a.loyalty_card_id AND r.channel = a.channel) AS removed
    FROM fact_loyalty_card_add a
    WHERE event_type = 'SUCCESS' AND EXISTS (
        SELECT 1 FROM fact_user u
        WHERE u.user_id = a.user_id AND u.event_type = 'CREATED' AND u.event_date_time::DATE <= a.event_date_time::DATE)
), holders AS (
    SELECT user_id, min(added) AS started,
           least(if(count(removed) = count(*), max(removed), NULL),
                 (SELECT max(event_date_time)::DATE FROM fact_user u
                  WHERE u.user_id = adds.user_id AND event_type = 'DELETED')) AS ended
    FROM adds GROUP BY user_id
), moves AS (
    SELECT brand, unnest([started, ended]) AS date, unnest([1, -1]) AS step
    FROM holders LEFT JOIN user_brands USING (user_id)
), daily AS (
    SELECT date, brand, count(brand) FILTER (step = 1) AS lc_users_created,
           count(brand) FILTER (step = -1) AS lc_users_deleted
    FROM dim_date LEFT JOIN moves USING (date)
    WHERE date BETWEEN (SELECT min(started) FROM holders) AND (SELECT max(ended) FROM holders)
    GROUP BY ALL
)
SELECT *, lc_users_created - lc_users_deleted AS daily_change_in_lc_users,
       (sum(lc_users_created - lc_users_deleted) OVER (PARTITION BY brand ORDER BY date))::BIGINT
           AS total_lc_users_count
FROM daily
