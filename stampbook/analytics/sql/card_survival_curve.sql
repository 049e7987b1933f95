WITH added AS (
    SELECT user_id, loyalty_card_id, loyalty_plan_id, min(event_date_time) AS began
    FROM fact_loyalty_card_add JOIN dim_loyalty_card USING (loyalty_card_id)
    WHERE event_type = 'SUCCESS' AND event_date_time < TIMESTAMP '2024-01-02'
        AND user_id IS NOT NULL AND loyalty_plan_id IS NOT NULL
    GROUP BY ALL
), ended AS (
    SELECT *, (SELECT min(event_date_time)::DATE FROM fact_loyalty_card_removed
               WHERE user_id = a.user_id AND loyalty_card_id = a.loyalty_card_id
                   AND event_date_time >= began AND event_date_time < TIMESTAMP '2024-01-02') AS removed_on
    FROM added a
), holdings AS (
    SELECT *, (coalesce(removed_on, DATE '2024-01-01') - began::DATE)::INT AS days FROM ended
), steps AS (
    SELECT loyalty_plan_id, days,
           (SELECT count(*) FROM holdings WHERE loyalty_plan_id = h.loyalty_plan_id AND days >= h.days) AS at_risk,
           count(*) AS removed
    FROM holdings h WHERE removed_on IS NOT NULL
    GROUP BY loyalty_plan_id, days
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY loyalty_plan_id ORDER BY days) AS survival FROM steps
