WITH decisive AS (
    SELECT *, CASE WHEN rolling_avg_voltage < 25 THEN 'RAISED' ELSE 'CLEARED' END AS action
    FROM monitor
    WHERE rolling_avg_voltage < 25 OR rolling_avg_voltage >= 25.5
),
changes AS (
    FROM decisive QUALIFY action <> lag(action, 1, 'CLEARED') OVER (PARTITION BY satellite_id ORDER BY reading_no)
)
SELECT satellite_id, row_number() OVER (PARTITION BY satellite_id ORDER BY reading_no) AS alert_no,
    action, event_ts, rolling_avg_voltage
FROM changes
