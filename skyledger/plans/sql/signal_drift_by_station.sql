WITH samples AS (
    SELECT ground_station_id, time_bucket(INTERVAL 1 HOUR, event_ts) + to_hours(age) AS hour_start, age, signal_dbm
    FROM readings, (VALUES (0), (1)) AS ages(age)
    WHERE ground_station_id IS NOT NULL AND signal_dbm IS NOT NULL
),
shares AS (
    SELECT *, sum(1 - age) OVER up_to / sum(1 - age) OVER pair - sum(age) OVER up_to / sum(age) OVER pair AS gap
    FROM samples
    WINDOW pair AS (PARTITION BY ground_station_id, hour_start),
        up_to AS (PARTITION BY ground_station_id, hour_start ORDER BY signal_dbm)
)
SELECT ground_station_id, hour_start,
    count(*) FILTER (age = 0) AS signals, count(*) FILTER (age = 1) AS previous_signals,
    avg(signal_dbm) FILTER (age = 0) AS mean_dbm, avg(signal_dbm) FILTER (age = 1) AS previous_mean_dbm,
    max(abs(gap)) AS ks_distance
FROM shares
GROUP BY ground_station_id, hour_start
HAVING signals > 0 AND previous_signals > 0
