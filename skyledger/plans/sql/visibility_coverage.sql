SELECT window_id,
    CASE WHEN set_ts IS NULL OR set_ts <= rise_ts THEN 'BAD_WINDOW' WHEN count(event_ts) > 0 THEN 'USED'
        ELSE 'UNUSED' END AS status,
    count(event_ts) AS readings, min(event_ts) AS first_heard, max(event_ts) AS last_heard,
    avg(signal_dbm) AS avg_signal_dbm
FROM visibility_windows AS planned
LEFT JOIN readings AS heard
    ON heard.satellite_id = planned.satellite_id AND heard.ground_station_id = planned.ground_station_id
    AND event_ts >= rise_ts AND event_ts < set_ts
GROUP BY window_id, rise_ts, set_ts
