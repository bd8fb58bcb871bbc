SELECT satellite_id, ground_station_id, count(*) AS record_count,
    min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM readings
GROUP BY ALL
