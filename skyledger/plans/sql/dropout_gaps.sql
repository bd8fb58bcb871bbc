SELECT satellite_id, gap_start, gap_end, gap_seconds FROM dropouts
