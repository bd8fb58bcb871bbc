WITH runs AS (
    SELECT *, CASE WHEN run_no = 1 THEN 0 ELSE 70 + 30 * (run_no - 2) END AS run_day
    FROM (
        SELECT delivery, (row_number() OVER (ORDER BY delivery))::INT AS run_no
        FROM (
            SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, min(landed_at)) AS delivery
            FROM landing_lines GROUP BY file_path
        )
    )
),
layers AS (
    SELECT 'bronze_telemetry' AS table_name, 30 AS kept_days, * FROM landed_rows
    UNION ALL
    SELECT 'telemetry_quarantine', 90, * FROM landed_rows WHERE NOT is_valid
    UNION ALL
    SELECT 'telemetry_curated', 90, landed_rows.*
    FROM landed_rows JOIN watermarks USING (origin, delivery)
    WHERE is_valid AND coalesce(event_ts > watermark, true)
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY delivery) = 1
),
held AS MATERIALIZED (
    SELECT later.run_no, layers.*, own.run_day + kept_days AS last_day
    FROM layers JOIN runs own USING (delivery)
        JOIN runs later ON later.run_day BETWEEN own.run_day AND own.run_day + kept_days
),
curated AS (FROM held WHERE table_name = 'telemetry_curated'),
stored_rows(run_no, table_name, satellite_id, records, rolling) AS (
    SELECT run_no, table_name, satellite_id, 1, NULL::DOUBLE FROM held
    UNION ALL
    SELECT run_no, 'telemetry_volume_by_station', satellite_id, count(*), NULL
    FROM curated GROUP BY run_no, satellite_id, ground_station_id
    UNION ALL
    SELECT run_no, 'voltage_degradation_monitor', satellite_id, 1,
        (2 * sum((battery_voltage * 1e9)::BIGINT) OVER frame + count(*) OVER frame * 1000000)
            // (count(*) OVER frame * 2000000) / 1000
    FROM curated
    WINDOW frame AS (
        PARTITION BY run_no, satellite_id ORDER BY event_ts, battery_voltage, ground_station_id NULLS FIRST
        ROWS 49 PRECEDING
    )
    UNION ALL
    SELECT run_no, 'signal_strength_report', satellite_id, count(*), NULL FROM curated GROUP BY run_no, satellite_id
    UNION ALL
    SELECT run_no, 'subsystem_alert_correlation', NULL, count(*), NULL
    FROM held WHERE table_name = 'telemetry_quarantine' GROUP BY run_no, subsystem, error_code
),
expired AS (
    SELECT following.run_no, table_name, count(*) AS removed
    FROM held JOIN runs following ON following.run_no = held.run_no + 1 AND following.run_day > last_day
    GROUP BY ALL
),
names(table_name, is_layer) AS (
    VALUES ('bronze_telemetry', true), ('telemetry_quarantine', true), ('telemetry_curated', true),
        ('telemetry_volume_by_station', false), ('voltage_degradation_monitor', false),
        ('signal_strength_report', false), ('subsystem_alert_correlation', false)
)
SELECT run_no, table_name, count(records) AS row_count, coalesce(sum(records), 0)::BIGINT AS records,
    CASE WHEN table_name <> 'subsystem_alert_correlation' THEN count(DISTINCT satellite_id) END AS satellites,
    CASE WHEN is_layer THEN coalesce(removed, 0) END AS rows_expired, avg(rolling) AS mean_rolling_voltage
FROM (FROM runs, names) LEFT JOIN stored_rows USING (run_no, table_name) LEFT JOIN expired USING (run_no, table_name)
GROUP BY run_no, table_name, is_layer, removed
