WITH lags AS (
    SELECT satellite_id, count(*) AS readings, count(*) FILTER (abs(lag) > 86400) AS clock_faults,
        min(lag) FILTER (abs(lag) <= 86400) AS min_lag_s
    FROM (SELECT satellite_id, (epoch_us(ingestion_timestamp) - epoch_us(event_ts)) / 1e6 AS lag FROM readings)
    GROUP BY satellite_id
)
SELECT *, median(floor(min_lag_s)) OVER () - min_lag_s AS offset_s,
    CASE WHEN offset_s > 60 THEN 'FAST' WHEN offset_s < -60 THEN 'SLOW_OR_DELAYED'
        WHEN offset_s IS NOT NULL THEN 'OK' END AS verdict
FROM lags
