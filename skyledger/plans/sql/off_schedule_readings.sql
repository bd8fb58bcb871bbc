SELECT heard.satellite_id, event_ts, subsystem, heard.ground_station_id, signal_dbm,
    count(DISTINCT planned.ground_station_id) AS stations_in_view
FROM readings AS heard
LEFT JOIN visibility_windows AS planned
    ON heard.satellite_id = planned.satellite_id AND event_ts >= rise_ts AND event_ts < set_ts
WHERE heard.ground_station_id IS NOT NULL
GROUP BY payload, heard.satellite_id, event_ts, subsystem, heard.ground_station_id, signal_dbm
HAVING count(*) FILTER (planned.ground_station_id = heard.ground_station_id) = 0
