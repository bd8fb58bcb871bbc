SELECT satellite_id, event_ts, battery_voltage, rolling_avg_voltage, health_status, ground_station_id
FROM monitors
WHERE reading_set = 'landed'
