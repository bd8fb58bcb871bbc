SELECT folder, count(DISTINCT _source_file) AS files, count(*) AS row_count,
    count(DISTINCT satellite_id) AS satellites,
    count(*) FILTER (folder <> '' AND folder IS DISTINCT FROM ground_station_id) AS foreign_rows
FROM (SELECT *, regexp_extract(_source_file, '^(.*)/', 1) AS folder FROM landed_rows)
GROUP BY folder
