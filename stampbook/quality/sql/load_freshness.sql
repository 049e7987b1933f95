-- uses: source_events
SELECT source, inserted_date_time::DATE AS load_date, count(*) AS rows_loaded,
       count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (inserted_date_time > event_date_time + INTERVAL 24 HOUR) AS late_rows,
       floor(max(epoch_us(inserted_date_time) - epoch_us(event_date_time)) / 1e6)::BIGINT AS max_lag_seconds,
       min(event_date_time) AS oldest_event, max(event_date_time) AS newest_event
FROM source_events
GROUP BY ALL
