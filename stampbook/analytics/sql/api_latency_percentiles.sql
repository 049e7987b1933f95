WITH endpoints AS (
    SELECT date_time::DATE AS date, channel, method,
           array_to_string([if(regexp_full_match(segment, '[0-9]+'), '{id}', segment)
                            FOR segment IN string_split(string_split(path, '?')[1], '/')], '/') AS endpoint,
           response_time
    FROM (SELECT DISTINCT * FROM fact_api_response_time WHERE response_time IS NOT NULL)
), sorted AS (
    SELECT date, channel, method, endpoint, count(*) AS calls, list_sort(list(response_time)) AS times
    FROM endpoints GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(50 * calls + 99) // 100] AS p50, times[(95 * calls + 99) // 100] AS p95,
       times[(99 * calls + 99) // 100] AS p99
FROM sorted
