WITH period AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, min(ingestion_timestamp)), max(ingestion_timestamp), INTERVAL 1 MINUTE
    )) AS tick
    FROM bronze_rows
),
heard AS (
    SELECT satellite_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS tick, bool_or(is_valid) AS is_good
    FROM bronze_rows
    GROUP BY ALL
),
grid AS (
    SELECT satellite_id, is_good, count(is_good) OVER (PARTITION BY satellite_id ORDER BY tick) AS heard_so_far
    FROM (FROM satellites, period) LEFT JOIN heard USING (satellite_id, tick)
)
SELECT satellite_id, count(*) FILTER (is_good) AS good_minutes, count(*) FILTER (NOT is_good) AS faulty_minutes,
    count(*) FILTER (is_good IS NULL) AS silent_minutes, good_minutes / count(*) AS availability,
    max(silence) AS longest_silence_minutes
FROM (
    SELECT *, count(*) FILTER (is_good IS NULL) OVER (PARTITION BY satellite_id, heard_so_far) AS silence FROM grid
)
GROUP BY satellite_id
