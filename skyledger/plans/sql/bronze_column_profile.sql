WITH cells(hour_start, column_name, text, number) AS (
    SELECT delivery, 'satellite_id', satellite_id, NULL::DOUBLE FROM bronze_rows
    UNION ALL SELECT delivery, 'event_timestamp', event_timestamp, NULL FROM bronze_rows
    UNION ALL SELECT delivery, 'subsystem', subsystem, NULL FROM bronze_rows
    UNION ALL SELECT delivery, 'ground_station_id', ground_station_id, NULL FROM bronze_rows
    UNION ALL SELECT delivery, 'battery_voltage', NULL, battery_voltage FROM bronze_rows
    UNION ALL SELECT delivery, 'signal_dbm', NULL, signal_dbm FROM bronze_rows
),
counted AS (
    SELECT *, text IS NOT NULL OR number IS NOT NULL AS is_filled,
        count(*) OVER (PARTITION BY hour_start, column_name, text, number) AS equal_rows
    FROM cells
)
SELECT hour_start, column_name, count(*) AS row_count, count(*) FILTER (NOT is_filled) AS null_rows,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_values,
    coalesce(max(equal_rows) FILTER (is_filled), 0) AS top_value_rows,
    CASE WHEN column_name NOT IN ('battery_voltage', 'signal_dbm')
        THEN count(*) FILTER (regexp_full_match(text, ' *')) END AS blank_rows,
    max(length(text))::INT AS max_length,
    min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM counted
GROUP BY hour_start, column_name
