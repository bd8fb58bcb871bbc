SELECT payload.*, event_ts, origin, ingestion_timestamp FROM merged_readings
