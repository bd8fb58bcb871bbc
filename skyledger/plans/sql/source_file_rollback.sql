WITH files AS (
    SELECT _source_file, 100 * count(*) FILTER (NOT is_valid) > 40 * count(*) AS is_withdrawn
    FROM bronze_rows
    GROUP BY _source_file
)
SELECT payload.*, CASE WHEN bool_and(is_withdrawn) THEN 'deleted' ELSE 'kept' END AS outcome,
    first(_source_file ORDER BY ingestion_timestamp, _source_file) FILTER (NOT is_withdrawn) AS surviving_file
FROM valid_rows JOIN files USING (_source_file)
GROUP BY payload
HAVING bool_or(is_withdrawn)
