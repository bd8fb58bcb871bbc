SELECT satellite_id, min_signal_dbm, avg_signal_dbm, max_signal_dbm, reading_count,
    window_start, window_end, signal_stddev, signal_quality, added_readings
FROM signal_reports
WHERE reading_set = 'merged'
