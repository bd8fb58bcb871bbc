WITH arrivals AS (
    SELECT ground_station_id, (epoch_us(ingestion_timestamp) - epoch_us(event_ts)) / 1e6 AS lag,
        event_ts < max(event_ts) OVER (
            PARTITION BY satellite_id ORDER BY epoch_us(ingestion_timestamp)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS overtaken
    FROM readings
)
SELECT ground_station_id, count(*) AS readings,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_lag_s,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_s,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_s,
    max(lag) AS max_lag_s, count(*) FILTER (lag > 600) AS over_10_minutes,
    count(*) FILTER (overtaken) AS out_of_order
FROM arrivals
GROUP BY ground_station_id
