SELECT satellite_id, subsystem, event_ts, battery_voltage, signal_dbm, ground_station_id
FROM valid_rows
WHERE event_ts <= ingestion_timestamp + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY satellite_id, subsystem
    ORDER BY event_ts DESC, battery_voltage DESC, signal_dbm DESC NULLS LAST, ground_station_id DESC NULLS LAST
) = 1
