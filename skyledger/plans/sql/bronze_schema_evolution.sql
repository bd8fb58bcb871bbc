WITH added AS (
    FROM landed_fields JOIN json_kinds USING (type)
    WHERE key NOT IN ('satellite_id', 'event_timestamp', 'subsystem', 'ground_station_id', 'metrics',
        'ingestion_timestamp', '_source_file')
),
new_columns AS (
    SELECT key, delivery AS first_delivery,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS column_kind
    FROM added
    GROUP BY key, delivery
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY delivery) = 1
)
SELECT key AS column_name, column_kind AS kind, first_delivery,
    count(*) FILTER (
        column_kind IN ('string', added.kind) OR (column_kind = 'double' AND added.kind = 'bigint')
    ) AS filled_rows,
    (SELECT count(*) FROM landed_lines) - filled_rows AS null_rows
FROM new_columns JOIN added USING (key)
GROUP BY key, column_kind, first_delivery
