WITH runs AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY satellite_id, health_status ORDER BY reading_no) AS run
    FROM monitor
)
SELECT satellite_id, row_number() OVER periods AS period_no, health_status, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER periods AS valid_to, count(*) AS readings,
    min(rolling_avg_voltage) AS lowest_rolling_voltage
FROM runs
GROUP BY satellite_id, health_status, run
WINDOW periods AS (PARTITION BY satellite_id ORDER BY min(reading_no))
