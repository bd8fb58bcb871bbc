WITH marks AS (
    SELECT batch.ingestion_timestamp,
        max({'event_ts': event_ts, 'sender': satellite_id, 'arrival': earlier.ingestion_timestamp}) AS setter,
        max(least(event_ts, earlier.ingestion_timestamp)) AS honest
    FROM (SELECT DISTINCT ingestion_timestamp FROM readings) AS batch
    JOIN readings AS earlier ON earlier.ingestion_timestamp < batch.ingestion_timestamp
    GROUP BY batch.ingestion_timestamp
)
SELECT setter.sender AS culprit_id, count(*) AS lost_readings, count(DISTINCT satellite_id) AS affected_satellites,
    min(ingestion_timestamp) AS first_loss, max(ingestion_timestamp) AS last_loss,
    max(epoch_us(setter.event_ts) - epoch_us(setter.arrival)) / 1e6 AS max_lead_s
FROM readings JOIN marks USING (ingestion_timestamp)
WHERE event_ts <= setter.event_ts - INTERVAL 10 MINUTE AND event_ts > honest - INTERVAL 10 MINUTE
GROUP BY culprit_id
