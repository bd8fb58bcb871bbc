WITH pins AS (
    SELECT [
        ('satellite_id', 'VARCHAR'), ('event_timestamp', 'VARCHAR'), ('subsystem', 'VARCHAR'),
        ('ground_station_id', 'VARCHAR'), ('metrics', 'OBJECT'),
        ('metrics.battery_voltage', 'U?BIGINT|DOUBLE'), ('metrics.signal_dbm', 'U?BIGINT|DOUBLE')
    ] AS pinned
),
checked AS (
    SELECT *, [
        pin[1] FOR pin IN pinned IF NOT regexp_full_match(json_type(doc, '$.' || pin[1]), 'NULL|' || pin[2])
    ] AS misfits
    FROM landed_lines, pins
)
SELECT file_path, line_no, CASE WHEN doc IS NULL THEN 'NOT_AN_OBJECT' ELSE 'WRONG_TYPE' END AS problem,
    CASE WHEN doc IS NOT NULL THEN array_to_string(misfits, '|') END AS bad_fields, raw_line
FROM checked
WHERE doc IS NULL OR len(misfits) > 0
