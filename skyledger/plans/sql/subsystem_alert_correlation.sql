SELECT subsystem, error_code, count(*) AS alert_count,
    min(ingestion_timestamp) AS first_alert, max(ingestion_timestamp) AS last_alert,
    count(DISTINCT satellite_id) AS affected_satellites
FROM invalid_rows
GROUP BY ALL
