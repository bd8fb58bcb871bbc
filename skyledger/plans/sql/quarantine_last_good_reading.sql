WITH good AS (SELECT satellite_id, event_ts, min(battery_voltage) AS volts FROM readings GROUP BY ALL),
bad AS (FROM invalid_rows WHERE error_code = 'OOB_BATTERY_VOLTAGE')
SELECT bad.satellite_id, bad.event_ts, bad.battery_voltage AS bad_voltage,
    CASE WHEN earlier.event_ts >= bad.event_ts - INTERVAL 10 MINUTE THEN earlier.event_ts END AS before_ts,
    CASE WHEN before_ts IS NOT NULL THEN earlier.volts END AS before_voltage,
    CASE WHEN later.event_ts <= bad.event_ts + INTERVAL 10 MINUTE THEN later.event_ts END AS after_ts,
    CASE WHEN after_ts IS NOT NULL THEN later.volts END AS after_voltage
FROM bad
ASOF LEFT JOIN good AS earlier ON bad.satellite_id = earlier.satellite_id AND bad.event_ts >= earlier.event_ts
ASOF LEFT JOIN good AS later ON bad.satellite_id = later.satellite_id AND bad.event_ts < later.event_ts
