SELECT satellite_id, rank() OVER (ORDER BY min_signal_dbm NULLS FIRST) AS weakness_rank,
    min_signal_dbm, avg_signal_dbm, reading_count, signal_quality
FROM signal_reports
WHERE reading_set = 'bronze'
