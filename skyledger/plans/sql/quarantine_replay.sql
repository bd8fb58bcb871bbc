SELECT satellite_id, subsystem, ground_station_id, battery_voltage, signal_dbm,
    time_bucket(INTERVAL 1 SECOND, ingestion_timestamp) AS estimated_ts, error_code, count(*) AS copies
FROM invalid_rows
WHERE error_code IN ('MISSING_TIMESTAMP', 'INVALID_TIMESTAMP')
GROUP BY ALL
