SELECT payload.*, event_ts, ingestion_timestamp, _source_file, copies FROM readings
