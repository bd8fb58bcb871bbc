WITH fates AS (
    SELECT delivery, watermark, CASE
        WHEN NOT is_valid THEN 'quarantined'
        WHEN event_ts <= watermark THEN 'late'
        WHEN row_number() OVER (PARTITION BY payload ORDER BY delivery) > 1 THEN 'duplicate'
        ELSE 'curated'
    END AS fate
    FROM bronze_rows JOIN watermarks USING (origin, delivery)
)
SELECT delivery, watermark, count(*) AS bronze_rows,
    count(*) FILTER (fate = 'quarantined') AS quarantined_rows, count(*) FILTER (fate = 'late') AS late_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'curated') AS curated_rows
FROM fates
GROUP BY ALL
