SELECT satellite_id, ingestion_timestamp AS last_heard, last_heard + INTERVAL 10 MINUTE AS alert_at,
    lead(ingestion_timestamp) OVER (PARTITION BY satellite_id ORDER BY ingestion_timestamp) AS resumed_at
FROM bronze_rows
WHERE NOT missing_id
QUALIFY coalesce(resumed_at, (SELECT max(ingestion_timestamp) FROM bronze_rows)) > alert_at
