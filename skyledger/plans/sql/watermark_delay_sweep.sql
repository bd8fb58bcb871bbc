WITH delays(delay_minutes) AS (VALUES (1), (5), (10), (30), (60)),
marks AS (
    SELECT *, lag(mark) OVER (PARTITION BY delay_minutes ORDER BY ingestion_timestamp) AS previous_mark
    FROM (
        SELECT delay_minutes, ingestion_timestamp,
            max(max(event_ts)) OVER (PARTITION BY delay_minutes ORDER BY ingestion_timestamp)
                - to_minutes(delay_minutes) AS mark
        FROM valid_rows, delays
        GROUP BY delay_minutes, ingestion_timestamp
    )
),
payloads AS (
    SELECT delay_minutes, event_ts, min(ingestion_timestamp) AS arrival,
        count(*) FILTER (event_ts <= previous_mark) AS late, late < count(*) AS is_kept
    FROM valid_rows JOIN marks USING (ingestion_timestamp)
    GROUP BY delay_minutes, payload, event_ts
),
remembered AS (
    SELECT delay_minutes, ingestion_timestamp, count(*) AS held
    FROM marks JOIN payloads USING (delay_minutes)
    WHERE is_kept AND arrival <= ingestion_timestamp AND event_ts > mark
    GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(late), 0)::BIGINT AS late_rows,
    count(*) FILTER (NOT is_kept) AS lost_readings, count(*) FILTER (is_kept) AS kept_readings,
    coalesce(any_value(peak), 0) AS peak_remembered
FROM delays
LEFT JOIN payloads USING (delay_minutes)
LEFT JOIN (SELECT delay_minutes, max(held) AS peak FROM remembered GROUP BY ALL) USING (delay_minutes)
GROUP BY delay_minutes
