SELECT satellite_id, time_bucket(INTERVAL 10 MINUTE, event_ts) AS bucket_start, count(*) AS readings,
    min(rolling_avg_voltage) AS min_rolling_voltage, max(rolling_avg_voltage) AS max_rolling_voltage,
    arg_max(rolling_avg_voltage, reading_no) AS last_rolling_voltage
FROM monitor
GROUP BY ALL
