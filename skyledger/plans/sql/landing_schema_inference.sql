WITH pins(field_path, pinned) AS (
    VALUES ('satellite_id', 'string'), ('event_timestamp', 'string'), ('subsystem', 'string'),
        ('ground_station_id', 'string'), ('metrics', 'struct'),
        ('metrics.battery_voltage', 'double'), ('metrics.signal_dbm', 'double')
),
paths(field_path, type) AS (
    SELECT key, type FROM landed_fields
    UNION ALL
    SELECT parent.key || '.' || child.key, child.type
    FROM (FROM landed_fields WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS child
)
SELECT field_path, pinned IS NOT NULL AS hinted,
    coalesce(pinned, CASE WHEN count(DISTINCT json_kinds.kind) = 1 THEN min(json_kinds.kind)
        WHEN bool_and(json_kinds.kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END) AS kind,
    count(*) AS present_lines, count(*) FILTER (type = 'NULL') AS null_lines,
    count(*) FILTER (replace(json_kinds.kind, 'bigint', 'double') <> pinned) AS misfit_lines
FROM paths LEFT JOIN json_kinds USING (type) LEFT JOIN pins USING (field_path)
GROUP BY field_path, pinned
