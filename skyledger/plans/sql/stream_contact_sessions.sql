WITH steps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY satellite_id, ground_station_id ORDER BY event_ts)
        + INTERVAL 5 MINUTE AS opens
    FROM readings
    WHERE ground_station_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY satellite_id, ground_station_id ORDER BY event_ts) AS contact
    FROM steps
)
SELECT satellite_id, ground_station_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS readings, max(signal_dbm) AS peak_signal_dbm
FROM numbered
GROUP BY satellite_id, ground_station_id, contact
