WITH points AS (
    SELECT satellite_id, event_ts, avg(battery_voltage) AS volts,
        lead(event_ts) OVER series AS next_ts, lead(avg(battery_voltage)) OVER series AS next_volts,
        epoch_us(next_ts) - epoch_us(event_ts) AS distance
    FROM readings
    GROUP BY satellite_id, event_ts
    WINDOW series AS (PARTITION BY satellite_id ORDER BY event_ts)
)
SELECT satellite_id, event_ts AS grid_ts, volts AS voltage, 0::DOUBLE AS bridged_seconds
FROM points
WHERE event_ts = time_bucket(INTERVAL 1 MINUTE, event_ts)
UNION ALL
SELECT satellite_id, time_bucket(INTERVAL 1 MINUTE, event_ts) + to_minutes(step) AS tick,
    volts + (next_volts - volts) * (epoch_us(tick) - epoch_us(event_ts)) / distance, distance / 1e6
FROM points, generate_series(1, 10) AS steps(step)
WHERE distance <= 600e6 AND tick < next_ts
