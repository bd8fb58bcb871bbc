WITH serving AS (
    FROM readings
    WHERE ground_station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY satellite_id, event_ts ORDER BY signal_dbm DESC NULLS LAST, ground_station_id
    ) = 1
),
steps AS (
    SELECT satellite_id, lag(ground_station_id) OVER series AS from_station, ground_station_id AS to_station,
        (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER series) / 1e6 AS gap
    FROM serving
    WINDOW series AS (PARTITION BY satellite_id ORDER BY event_ts)
)
SELECT from_station, to_station, count(*) AS handovers, count(DISTINCT satellite_id) AS satellites,
    avg(gap) AS avg_gap_seconds
FROM steps
WHERE from_station <> to_station AND gap <= 600
GROUP BY ALL
