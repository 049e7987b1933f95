WITH created AS (
    SELECT DISTINCT ON (user_id) user_id, channel, event_date_time AS created_at
    FROM fact_user WHERE event_type = 'CREATED' ORDER BY user_id, event_date_time, event_id
), requested AS (
    SELECT *, (SELECT min(event_date_time) FROM fact_loyalty_card_add
               WHERE user_id = u.user_id AND event_type = 'REQUEST' AND event_date_time >= created_at) AS requested_at
    FROM created u
), added AS (
    SELECT *, (SELECT min(event_date_time) FROM fact_loyalty_card_add
               WHERE user_id = u.user_id AND event_type = 'SUCCESS' AND event_date_time >= requested_at) AS added_at
    FROM requested u
), purchased AS (
    SELECT *, (SELECT min(event_date_time) FROM fact_transaction
               WHERE user_id = u.user_id AND event_date_time >= added_at) AS purchased_at
    FROM added u
)
SELECT date_trunc('month', created_at)::DATE AS signup_month, channel, count(*) AS created,
       count(requested_at) AS requested, count(added_at) AS added, count(purchased_at) AS purchased,
       avg(purchased_at::DATE - created_at::DATE) AS mean_days_to_purchase
FROM purchased
GROUP BY ALL
