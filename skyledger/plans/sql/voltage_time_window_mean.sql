SELECT DISTINCT ON (satellite_id, event_ts) satellite_id, event_ts, count(*) OVER recent AS window_readings,
    avg(battery_voltage) OVER recent AS window_avg_voltage, min(battery_voltage) OVER recent AS window_min_voltage
FROM readings
WINDOW recent AS (PARTITION BY satellite_id ORDER BY epoch_us(event_ts) RANGE 2999999999 PRECEDING)
