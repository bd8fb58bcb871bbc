WITH hours AS (
    SELECT *, count(*) OVER same_hour AS signal_count, avg(signal_dbm) OVER same_hour AS mean
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start FROM readings)
    WHERE signal_dbm IS NOT NULL
    WINDOW same_hour AS (PARTITION BY satellite_id, window_start)
    QUALIFY row_number() OVER (same_hour ORDER BY signal_dbm, event_ts, ground_station_id NULLS FIRST) = 1
)
SELECT satellite_id, window_start, signal_count, signal_dbm AS min_signal_dbm, event_ts AS weakest_ts,
    ground_station_id AS weakest_station,
    coalesce(round(try_cast(mean AS DECIMAL(27, 9)), 2)::DOUBLE, mean) AS avg_signal_dbm,
    CASE WHEN avg_signal_dbm < -100 THEN 'POOR' WHEN avg_signal_dbm < -80 THEN 'FAIR'
        WHEN avg_signal_dbm < -60 THEN 'GOOD' ELSE 'EXCELLENT' END AS signal_quality
FROM hours
