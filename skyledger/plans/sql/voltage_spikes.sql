SELECT satellite_id, event_ts, ground_station_id, battery_voltage,
    avg(battery_voltage) OVER baseline AS baseline_voltage, battery_voltage - baseline_voltage AS jump_volts
FROM monitor
WINDOW baseline AS (PARTITION BY satellite_id ORDER BY reading_no ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline >= 20
    AND round(abs(jump_volts) - 4 * stddev_samp(battery_voltage) OVER baseline, 9) > 1
