SELECT time_bucket(INTERVAL 15 MINUTE, date_time) - to_minutes(lead_in) AS window_start, channel, count(*) AS calls,
       count(*) FILTER (response_time > 1000) AS slow_calls, avg(response_time) AS mean_response_time,
       max(response_time) AS max_response_time
FROM (SELECT DISTINCT *, unnest([0, 15, 30, 45]) AS lead_in FROM fact_api_response_time)
GROUP BY ALL
