SELECT satellite_id, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
    count(*) AS signal_count, min(signal_dbm) AS min_signal_dbm, avg(signal_dbm) AS avg_signal_dbm
FROM readings, (VALUES (0), (5), (10)) AS starts(back)
WHERE signal_dbm IS NOT NULL
GROUP BY ALL
