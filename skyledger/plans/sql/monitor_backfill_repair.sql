SELECT satellite_id, event_ts, battery_voltage, rolling_avg_voltage, health_status, ground_station_id,
    added_in_frame
FROM monitors
WHERE reading_set = 'merged' AND added_in_frame > 0
