WITH duplicates AS (
    SELECT ground_station_id,
        (epoch_us(ingestion_timestamp) - min(epoch_us(ingestion_timestamp)) OVER copies) / 1e6 AS delay
    FROM valid_rows
    WINDOW copies AS (PARTITION BY payload ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER copies > 1
)
SELECT ground_station_id, count(*) AS duplicate_rows,
    count(*) FILTER (delay = 0) AS within_0_min, count(*) FILTER (delay <= 60) AS within_1_min,
    count(*) FILTER (delay <= 600) AS within_10_min, count(*) FILTER (delay <= 3600) AS within_60_min,
    max(delay) AS max_delay_s
FROM duplicates
GROUP BY ground_station_id
