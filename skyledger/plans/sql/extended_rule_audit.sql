SELECT satellite_id, event_ts, subsystem, ground_station_id, signal_dbm, _source_file,
    concat_ws('|',
        CASE WHEN satellites.satellite_id IS NULL THEN 'UNKNOWN_SATELLITE' END,
        CASE WHEN ground_stations.ground_station_id IS NULL THEN 'UNKNOWN_STATION' END,
        CASE WHEN coalesce(subsystem, '') NOT IN ('POWER', 'COMMS', 'THERMAL', 'ATTITUDE', 'PROPULSION', 'PAYLOAD')
            THEN 'UNKNOWN_SUBSYSTEM' END,
        CASE WHEN NOT coalesce(signal_dbm BETWEEN -120 AND -30, false) THEN 'OOB_SIGNAL' END,
        CASE WHEN event_ts > ingestion_timestamp + INTERVAL 10 MINUTE THEN 'FUTURE_TIMESTAMP' END
    ) AS warning_code
FROM valid_rows LEFT JOIN satellites USING (satellite_id) LEFT JOIN ground_stations USING (ground_station_id)
WHERE warning_code <> ''
