-- uses: report_days
WITH counted AS (
    SELECT provider_slug, user_id, age, event_date_time::DATE + age::INT AS date
    FROM (SELECT *, unnest(range(30)) AS age FROM fact_transaction)
    WHERE provider_slug IS NOT NULL AND user_id IS NOT NULL
)
SELECT date, provider_slug, count(DISTINCT user_id) FILTER (age < 1) AS users_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM counted JOIN report_days USING (date)
GROUP BY ALL
