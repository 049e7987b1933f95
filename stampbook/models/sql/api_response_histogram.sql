-- uses: report_days
SELECT date, response_time,
       count(*) FILTER (method IS NOT NULL AND path IS NOT NULL AND response_time IS NOT NULL) AS total_call_count
FROM fact_api_response_time LEFT JOIN report_days ON date = date_time::DATE
WHERE channel = 'API_A'
GROUP BY ALL
