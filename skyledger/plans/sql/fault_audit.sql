SELECT _source_file, count(*) AS row_count,
    count(*) FILTER (missing_id) AS missing_id,
    count(*) FILTER (missing_timestamp) AS missing_timestamp,
    count(*) FILTER (oob_voltage) AS oob_voltage,
    count(*) FILTER (invalid_timestamp) AS invalid_timestamp,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) - count(DISTINCT (payload, lacks_metrics)) AS duplicate_rows
FROM bronze_rows
GROUP BY _source_file
