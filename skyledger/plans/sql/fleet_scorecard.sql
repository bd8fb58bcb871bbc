WITH alerts AS (
    SELECT satellite_id, count(*) FILTER (NOT is_valid) AS invalid FROM bronze_rows WHERE NOT missing_id GROUP BY ALL
),
health AS (
    SELECT satellite_id, count(*) AS heard, count(DISTINCT ground_station_id) AS heard_by,
        max(event_ts) AS last_seen, arg_max(rolling_avg_voltage, reading_no) AS rolling_avg_voltage,
        arg_max(health_status, reading_no) AS health_status, avg(signal_dbm) AS avg_signal_dbm
    FROM monitor
    GROUP BY ALL
)
SELECT satellite_id, satellites.satellite_id IS NOT NULL AS in_roster, orbit_plane,
    coalesce(heard, 0) AS readings, coalesce(heard_by, 0) AS stations, coalesce(invalid, 0) AS alerts,
    last_seen, rolling_avg_voltage, health_status, avg_signal_dbm
FROM alerts LEFT JOIN health USING (satellite_id) FULL JOIN satellites USING (satellite_id)
