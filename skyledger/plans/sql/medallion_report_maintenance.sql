WITH landed_files AS (
    SELECT file_path AS _source_file, time_bucket(INTERVAL 15 MINUTE, min(landed_at)) AS arrival,
        dense_rank() OVER (ORDER BY time_bucket(INTERVAL 15 MINUTE, min(landed_at))) AS arrival_no
    FROM landing_lines GROUP BY file_path
),
refreshes AS (SELECT DISTINCT arrival_no AS refresh_no, arrival AS delivery FROM landed_files),
arrived AS MATERIALIZED (SELECT * EXCLUDE (delivery) FROM landed_rows JOIN landed_files USING (_source_file)),
accepted AS (
    FROM (
        SELECT *, max(event_ts) OVER (ORDER BY arrival_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM arrived WHERE is_valid
    )
    WHERE coalesce(event_ts > date_trunc('millisecond', newest) - INTERVAL 10 MINUTE, true)
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrival_no) = 1
),
curated AS MATERIALIZED (FROM accepted JOIN refreshes ON arrival_no <= refresh_no),
-- Every row of every report after every refresh, with its columns as one text.
states(refresh_no, table_name, records, content) AS MATERIALIZED (
    SELECT refresh_no, 'telemetry_volume_by_station', count(*),
        json_array(satellite_id, ground_station_id, count(*), min(event_ts), max(event_ts))
    FROM curated GROUP BY refresh_no, satellite_id, ground_station_id
    UNION ALL
    SELECT refresh_no, 'voltage_degradation_monitor', 1, json_array(
        satellite_id, event_ts, battery_voltage, ground_station_id,
        (2 * sum((battery_voltage * 1e9)::BIGINT) OVER frame + count(*) OVER frame * 1000000)
            // (count(*) OVER frame * 2000000)
    )
    FROM curated
    WINDOW frame AS (
        PARTITION BY refresh_no, satellite_id ORDER BY event_ts, battery_voltage, ground_station_id NULLS FIRST
        ROWS 49 PRECEDING
    )
    UNION ALL
    -- A satellite's statistics change only together with its number of readings.
    SELECT refresh_no, 'signal_strength_report', count(*), json_array(satellite_id, count(*))
    FROM curated GROUP BY refresh_no, satellite_id
    UNION ALL
    SELECT refresh_no, 'subsystem_alert_correlation', count(*), json_array(subsystem, error_code, count(*))
    FROM arrived JOIN refreshes ON arrival_no <= refresh_no
    WHERE NOT is_valid GROUP BY refresh_no, subsystem, error_code
),
changes AS (
    SELECT refresh_no, table_name, count(records) AS copies, sum(records) AS records, sum(side) AS net
    FROM (
        SELECT *, 1 AS side FROM states
        UNION ALL
        SELECT refresh_no + 1, table_name, NULL, content, -1 FROM states
    )
    GROUP BY refresh_no, table_name, content
),
names(table_name) AS (
    VALUES ('telemetry_volume_by_station'), ('voltage_degradation_monitor'), ('signal_strength_report'),
        ('subsystem_alert_correlation')
)
SELECT delivery, table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(records), 0)::BIGINT AS records, sum(greatest(net, 0))::BIGINT AS rows_added,
    sum(greatest(-net, 0))::BIGINT AS rows_removed
FROM (FROM refreshes, names) LEFT JOIN changes USING (refresh_no, table_name)
GROUP BY delivery, table_name
