SELECT payload.*, ingestion_timestamp AS resent_at, live_copies, first_live_at
FROM resent_rows AS resent, LATERAL (
    SELECT count(*) AS live_copies, min(live.ingestion_timestamp) AS first_live_at
    FROM valid_rows AS live
    WHERE live.payload IS NOT DISTINCT FROM resent.payload
        AND live.ingestion_timestamp <= resent.ingestion_timestamp
        AND live.ingestion_timestamp >= resent.ingestion_timestamp - INTERVAL 60 MINUTE
)
WHERE is_valid
