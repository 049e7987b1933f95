-- uses: purchases
WITH members AS (
    SELECT user_id, max(event_date_time)::DATE AS last_date, count(*) AS transactions,
           sum(spend_amount)::DECIMAL(28, 2) AS spend
    FROM purchases
    WHERE user_id IS NOT NULL AND spend_amount IS NOT NULL AND spend_currency = 'GBP'
        AND event_date_time < TIMESTAMP '2024-01-02'
    GROUP BY user_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM members
