WITH usable AS (
    SELECT *, (epoch_us(event_ts) - max(epoch_us(event_ts)) OVER (PARTITION BY satellite_id)) / 3600e6 AS hours
    FROM readings
    WHERE abs(epoch_us(event_ts) - epoch_us(ingestion_timestamp)) <= 24 * 3600e6
)
SELECT satellite_id, count(*) AS readings, max(event_ts) AS last_ts,
    regr_slope(battery_voltage, hours) AS slope_v_per_hour,
    regr_intercept(battery_voltage, hours) AS fitted_voltage,
    CASE WHEN fitted_voltage < 25 THEN 0
        WHEN slope_v_per_hour < -0.01 THEN (25 - fitted_voltage) / slope_v_per_hour END AS hours_to_critical
FROM usable
GROUP BY satellite_id
HAVING count(DISTINCT event_ts) >= 10
