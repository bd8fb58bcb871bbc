SELECT ground_station_id, time_bucket(INTERVAL 5 MINUTE, ingestion_timestamp) AS window_start,
    count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
    row_count >= 10 AND 4 * invalid_rows > row_count AS alarm
FROM bronze_rows
GROUP BY ground_station_id, window_start
