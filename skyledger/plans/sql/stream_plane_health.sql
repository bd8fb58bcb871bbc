SELECT orbit_plane, time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, count(*) AS readings,
    count(DISTINCT satellite_id) AS satellites,
    count(DISTINCT satellite_id) FILTER (battery_voltage < 25) AS low_satellites,
    avg(battery_voltage) AS avg_voltage
FROM readings LEFT JOIN satellites USING (satellite_id)
GROUP BY ALL
