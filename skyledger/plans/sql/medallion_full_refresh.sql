WITH curated AS (SELECT DISTINCT payload.* FROM landed_rows WHERE is_valid),
stored_rows(table_name, satellite_id, records) AS (
    SELECT 'bronze_telemetry', satellite_id, 1 FROM landed_rows
    UNION ALL
    SELECT 'telemetry_quarantine', satellite_id, 1 FROM landed_rows WHERE NOT is_valid
    UNION ALL
    SELECT 'telemetry_curated', satellite_id, 1 FROM curated
    UNION ALL
    SELECT 'telemetry_volume_by_station', satellite_id, count(*)
    FROM curated GROUP BY satellite_id, ground_station_id
    UNION ALL
    SELECT 'voltage_degradation_monitor', satellite_id, 1 FROM curated
    UNION ALL
    SELECT 'signal_strength_report', satellite_id, count(*) FROM curated GROUP BY satellite_id
    UNION ALL
    SELECT 'subsystem_alert_correlation', NULL, count(*)
    FROM landed_rows WHERE NOT is_valid GROUP BY subsystem, error_code
),
tags(table_name, quality) AS (
    VALUES ('bronze_telemetry', 'bronze'), ('telemetry_quarantine', 'silver_quarantine'),
        ('telemetry_curated', 'silver'), ('telemetry_volume_by_station', 'gold'),
        ('voltage_degradation_monitor', 'gold'), ('signal_strength_report', 'gold'),
        ('subsystem_alert_correlation', 'gold')
)
SELECT table_name, quality, count(records) AS row_count, coalesce(sum(records), 0)::BIGINT AS records,
    CASE WHEN table_name <> 'subsystem_alert_correlation' THEN count(DISTINCT satellite_id) END AS satellites
FROM tags LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name, quality
