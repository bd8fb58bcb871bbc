SELECT grouping(ground_station_id, subsystem, hour_start)::INT AS rolled_up,
    ground_station_id, subsystem, hour_start, count(*) AS readings, count(DISTINCT satellite_id) AS satellites,
    avg(battery_voltage) AS avg_voltage, avg(signal_dbm) AS avg_signal_dbm
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start FROM readings)
GROUP BY CUBE (ground_station_id, subsystem, hour_start)
HAVING count(*) > 0
