WITH points AS (SELECT satellite_id, event_ts, min(battery_voltage) AS battery_voltage FROM readings GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY satellite_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY satellite_id, battery_voltage ORDER BY event_ts) AS run
    FROM points
)
SELECT satellite_id, min(event_ts) AS run_start, max(event_ts) AS run_end, battery_voltage, count(*) AS points
FROM runs
GROUP BY satellite_id, battery_voltage, run
HAVING count(*) >= 10 AND run_end >= run_start + INTERVAL 5 MINUTE
