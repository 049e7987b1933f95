WITH members AS (
    SELECT user_id, loyalty_plan, count(*) OVER (PARTITION BY loyalty_plan) AS size
    FROM fact_loyalty_card_add WHERE event_type = 'SUCCESS' AND user_id IS NOT NULL AND loyalty_plan IS NOT NULL
    GROUP BY user_id, loyalty_plan
)
SELECT a.loyalty_plan AS plan_a, b.loyalty_plan AS plan_b, a.size AS members_a, b.size AS members_b,
       count(*) AS shared_members, count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT user_id) FROM members) / (a.size * b.size) AS lift
FROM members a JOIN members b ON a.user_id = b.user_id AND a.loyalty_plan < b.loyalty_plan
GROUP BY a.loyalty_plan, b.loyalty_plan, a.size, b.size
