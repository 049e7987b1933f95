-- uses: user_brands
WITH copies AS (
    SELECT *, row_number() OVER (ORDER BY event_date_time, event_id, brand) AS place
    FROM fact_loyalty_card_status_change
    LEFT JOIN user_brands USING (user_id) LEFT JOIN status_lookup ON code = to_status_id
), errors AS (
    SELECT to_status_id AS status_id, to_status AS status_description, status_group, status_rollup, user_id,
           brand, loyalty_card_id, loyalty_plan_name,
           (SELECT loyalty_plan_company FROM dim_loyalty_card card
            WHERE card.loyalty_card_id = copies.loyalty_card_id) AS loyalty_plan_company,
           (lag(to_status_id) OVER w = to_status_id) IS TRUE AS repeated_status,
           (lead(status_type) OVER w = 'Success') IS TRUE AS to_resolved,
           (max(place) FILTER (status_type = 'Success') OVER (PARTITION BY user_id, loyalty_plan_name) > place)
               IS TRUE AS is_resolved,
           lead(place) OVER w IS NULL AS is_final_state,
           event_date_time AS status_start_time, lead(event_date_time) OVER w AS status_end_time
    FROM copies
    WINDOW w AS (PARTITION BY user_id, loyalty_plan_name ORDER BY place)
    QUALIFY status_type = 'Error'
), timed AS (
    SELECT *, epoch_us(status_start_time) AS began, epoch_us(status_end_time) AS ended FROM errors
)
SELECT * EXCLUDE (began, ended),
       ended // 86400000000 - began // 86400000000 AS timediff_days,
       ended // 3600000000 - began // 3600000000 AS timediff_hours,
       ended // 60000000 - began // 60000000 AS timediff_mins,
       ended // 1000000 - began // 1000000 AS timediff_seconds,
       ended // 1000 - began // 1000 AS timediff_milliseconds
FROM timed
