WITH stored(table_name, kept_days, ingestion_timestamp) AS (
    SELECT 'bronze', 30, ingestion_timestamp FROM bronze_rows
    UNION ALL SELECT 'quarantine', 90, ingestion_timestamp FROM invalid_rows
    UNION ALL SELECT 'curated', 90, ingestion_timestamp FROM readings
)
SELECT table_name, timezone('UTC', ingestion_timestamp)::DATE AS ingestion_date, count(*) AS rows_before,
    count(*) FILTER (
        ingestion_timestamp >= TIMESTAMPTZ '2025-05-01 00:00:00+00' - to_hours(24 * kept_days)
    ) AS rows_kept,
    rows_before - rows_kept AS rows_removed
FROM stored
GROUP BY table_name, ingestion_date
