WITH bad AS (
    SELECT channel, date_trunc('hour', date_time) AS hour, count(*) AS calls,
           count(*) FILTER (response_time > 1000) AS slow_calls, max(response_time) AS slowest
    FROM (SELECT DISTINCT * FROM fact_api_response_time WHERE channel IS NOT NULL AND response_time IS NOT NULL)
    GROUP BY ALL HAVING slow_calls > calls / 2
), starts AS (
    SELECT channel, hour AS spell_start FROM bad
    WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.channel = bad.channel AND b.hour = bad.hour - INTERVAL 1 HOUR)
)
SELECT bad.channel, spell_start, max(hour) + INTERVAL 1 HOUR AS spell_end, count(*)::INT AS hours,
       sum(calls)::BIGINT AS calls, sum(slow_calls)::BIGINT AS slow_calls, max(slowest) AS max_response_time
FROM bad ASOF JOIN starts ON bad.channel = starts.channel AND hour >= spell_start
GROUP BY ALL
