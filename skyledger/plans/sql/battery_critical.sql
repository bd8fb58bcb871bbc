SELECT satellite_id, event_ts, battery_voltage, rolling_avg_voltage, ground_station_id
FROM monitor
WHERE health_status = 'CRITICAL'
