SELECT file_path, time_bucket(INTERVAL 1 HOUR, min(landed_at)) AS landed_hour, count(*) AS line_count,
    sum(strlen(raw_line) + 1)::BIGINT AS byte_count,
    sha256(string_agg(raw_line || chr(10), '' ORDER BY line_no)) AS content_sha256
FROM landing_lines
GROUP BY file_path
