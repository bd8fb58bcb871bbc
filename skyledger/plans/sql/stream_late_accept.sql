SELECT payload.*, event_ts, delivery, coalesce(event_ts <= watermark, false) AS is_late
FROM (SELECT DISTINCT origin, delivery, payload, event_ts FROM valid_rows)
JOIN watermarks USING (origin, delivery)
QUALIFY is_late OR delivery = min(delivery) OVER (PARTITION BY payload)
