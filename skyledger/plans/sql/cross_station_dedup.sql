SELECT satellite_id, event_ts, subsystem, ground_station_id, battery_voltage, signal_dbm,
    count(*) OVER event AS versions, count(DISTINCT ground_station_id) OVER event AS stations,
    count(DISTINCT battery_voltage) OVER event > 1 AS voltage_conflict
FROM readings
WINDOW event AS (PARTITION BY satellite_id, event_ts, subsystem)
QUALIFY row_number() OVER (
    event ORDER BY signal_dbm DESC NULLS LAST, ground_station_id NULLS LAST, battery_voltage
) = 1
