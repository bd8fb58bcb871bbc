WITH outages AS (
    SELECT ground_station_id,
        lag(ingestion_timestamp) OVER (PARTITION BY ground_station_id ORDER BY ingestion_timestamp) AS outage_start,
        ingestion_timestamp AS outage_end
    FROM bronze_rows JOIN ground_stations USING (ground_station_id)
    WHERE abs(epoch_us(ingestion_timestamp) - epoch_us(event_ts)) <= 120e6
    QUALIFY outage_end > outage_start + INTERVAL 10 MINUTE
)
SELECT *,
    (SELECT count(*) FROM bronze_rows
        WHERE ground_station_id = outages.ground_station_id AND event_ts > outage_start AND event_ts < outage_end
            AND ingestion_timestamp >= outage_end) AS delayed_rows,
    (SELECT count(*) FROM resent_rows
        WHERE ground_station_id = outages.ground_station_id AND event_ts > outage_start AND event_ts < outage_end
    ) AS retransmitted_rows
FROM outages
