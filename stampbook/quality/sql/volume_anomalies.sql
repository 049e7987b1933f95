-- uses: source_events
WITH days AS (
    SELECT source, unnest(generate_series(min(event_date_time)::DATE, DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS date
    FROM source_events GROUP BY source
), volumes AS (
    SELECT days.source, date, count(event_id) AS row_count
    FROM days LEFT JOIN source_events e ON e.source = days.source AND event_date_time::DATE = date
    GROUP BY ALL
), compared AS (
    SELECT *, if(count(*) OVER w = 14, avg(row_count) OVER w, NULL) AS baseline_mean,
           if(count(*) OVER w = 14, stddev_samp(row_count) OVER w, NULL) AS baseline_stddev
    FROM volumes
    WINDOW w AS (PARTITION BY source ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (abs(row_count - baseline_mean) > 3 * baseline_stddev + 1e-9) IS TRUE AS is_anomaly FROM compared
