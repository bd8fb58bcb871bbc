SELECT payload.*, event_ts, min(delivery) AS delivery
FROM valid_rows JOIN watermarks USING (origin, delivery)
WHERE watermark IS NULL OR event_ts > watermark
GROUP BY payload, event_ts
