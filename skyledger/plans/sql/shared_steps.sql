-- Steps that the statements in this folder build on, in DuckDB's dialect. They are written for
-- plainness rather than speed, and share no technique with the Spark jobs that they check.
WITH landed_lines AS NOT MATERIALIZED (
    SELECT *,
        time_bucket(INTERVAL 30 MINUTE, min(landed_at) OVER (PARTITION BY file_path)) AS delivery,
        CASE WHEN json_valid(raw_line) THEN
            CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END
        END AS doc
    FROM landing_lines
    QUALIFY NOT regexp_full_match(raw_line, '[ \t]*')
),
landed_fields AS NOT MATERIALIZED (
    SELECT delivery, field.key, field.value, field.type FROM landed_lines, json_each(doc) AS field
),
json_kinds(type, kind) AS (
    VALUES ('VARCHAR', 'string'), ('BOOLEAN', 'boolean'), ('BIGINT', 'bigint'), ('UBIGINT', 'bigint'),
        ('DOUBLE', 'double'), ('ARRAY', 'array'), ('OBJECT', 'struct')
),
flat_rows AS NOT MATERIALIZED (
    SELECT 'live' AS origin, satellite_id, event_timestamp, subsystem, ground_station_id,
        metrics.battery_voltage, metrics.signal_dbm, metrics IS NULL AS lacks_metrics,
        ingestion_timestamp, _source_file, time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) AS delivery
    FROM bronze_telemetry
    UNION ALL
    SELECT 'retransmit', satellite_id, event_timestamp, subsystem, ground_station_id,
        metrics.battery_voltage, metrics.signal_dbm, metrics IS NULL, ingestion_timestamp, _source_file, NULL
    FROM station_retransmits
    UNION ALL
    SELECT 'landing', doc ->> 'satellite_id', doc ->> 'event_timestamp', doc ->> 'subsystem',
        doc ->> 'ground_station_id',
        try_cast((doc -> '$.metrics.battery_voltage')::VARCHAR AS DOUBLE),
        try_cast((doc -> '$.metrics.signal_dbm')::VARCHAR AS DOUBLE),
        NULL, NULL, file_path, delivery
    FROM landed_lines
),
timed_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (parts),
        timezone('UTC', try_cast(parts.local || left(parts.fraction, 7) AS TIMESTAMP)) - to_minutes(coalesce(
            try_cast(parts.sign || parts.hours AS INT) * 60 + try_cast(parts.sign || parts.minutes AS INT), 0
        )) AS event_ts
    FROM (
        SELECT *, regexp_extract(
            event_timestamp,
            '^ *(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))? *$',
            ['local', 'fraction', 'sign', 'hours', 'minutes']
        ) AS parts
        FROM flat_rows
    )
),
checked_rows AS NOT MATERIALIZED (
    SELECT *,
        regexp_full_match(coalesce(satellite_id, ''), ' *') AS missing_id,
        regexp_full_match(coalesce(event_timestamp, ''), ' *') AS missing_timestamp,
        NOT coalesce(battery_voltage BETWEEN 0 AND 50, false) AS oob_voltage,
        NOT missing_timestamp AND event_ts IS NULL AS invalid_timestamp,
        concat_ws('|',
            CASE WHEN missing_id THEN 'MISSING_SATELLITE_ID' END,
            CASE WHEN missing_timestamp THEN 'MISSING_TIMESTAMP' END,
            CASE WHEN oob_voltage THEN 'OOB_BATTERY_VOLTAGE' END,
            CASE WHEN invalid_timestamp THEN 'INVALID_TIMESTAMP' END
        ) AS error_code,
        error_code = '' AS is_valid,
        struct_pack(
            satellite_id, event_timestamp, subsystem, ground_station_id, battery_voltage, signal_dbm
        ) AS payload
    FROM timed_rows
),
bronze_rows AS MATERIALIZED (FROM checked_rows WHERE origin = 'live'),
resent_rows AS MATERIALIZED (FROM checked_rows WHERE origin = 'retransmit'),
landed_rows AS MATERIALIZED (FROM checked_rows WHERE origin = 'landing'),
invalid_rows AS (FROM bronze_rows WHERE NOT is_valid),
valid_rows AS (FROM bronze_rows WHERE is_valid),
readings AS (
    SELECT *, count(*) OVER (PARTITION BY payload) AS copies
    FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY ingestion_timestamp, _source_file) = 1
),
merged_readings AS (
    FROM (FROM valid_rows UNION ALL FROM resent_rows WHERE is_valid)
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY origin, ingestion_timestamp) = 1
),
watermarks AS (
    SELECT origin, delivery, date_trunc('millisecond', max(max(event_ts) FILTER (is_valid)) OVER (
        PARTITION BY origin ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - INTERVAL 10 MINUTE AS watermark
    FROM (FROM bronze_rows UNION ALL FROM landed_rows)
    GROUP BY origin, delivery
),
-- Three sets of readings: bronze's, bronze's with the resent ones, and the landed ones that came in time.
reading_sets AS NOT MATERIALIZED (
    SELECT 'bronze' AS reading_set, * EXCLUDE (copies) FROM readings
    UNION ALL
    SELECT 'merged', * FROM merged_readings
    UNION ALL
    SELECT DISTINCT ON (payload) 'landed', landed_rows.*
    FROM landed_rows JOIN watermarks USING (origin, delivery)
    WHERE is_valid AND coalesce(event_ts > watermark, true)
),
monitors AS NOT MATERIALIZED (
    SELECT *,
        (2 * sum((battery_voltage * 1e9)::BIGINT) OVER frame + count(*) OVER frame * 1000000)
            // (count(*) OVER frame * 2000000) / 1000 AS rolling_avg_voltage,
        CASE WHEN rolling_avg_voltage < 25 THEN 'CRITICAL' WHEN rolling_avg_voltage < 30 THEN 'WARNING'
            ELSE 'NOMINAL' END AS health_status,
        count(*) FILTER (origin = 'retransmit') OVER frame AS added_in_frame
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY reading_set, satellite_id
            ORDER BY event_ts, battery_voltage, ground_station_id NULLS FIRST, origin
        ) AS reading_no
        FROM reading_sets
    )
    WINDOW frame AS (PARTITION BY reading_set, satellite_id ORDER BY reading_no ROWS 49 PRECEDING)
),
monitor AS MATERIALIZED (FROM monitors WHERE reading_set = 'bronze'),
signal_reports AS NOT MATERIALIZED (
    SELECT * EXCLUDE (mean, deviation),
        coalesce(round(try_cast(mean AS DECIMAL(27, 9)), 2)::DOUBLE, mean) AS avg_signal_dbm,
        coalesce(round(try_cast(deviation AS DECIMAL(27, 9)), 2)::DOUBLE, deviation) AS signal_stddev,
        CASE WHEN avg_signal_dbm < -100 THEN 'POOR' WHEN avg_signal_dbm < -80 THEN 'FAIR'
            WHEN avg_signal_dbm < -60 THEN 'GOOD' ELSE 'EXCELLENT' END AS signal_quality
    FROM (
        SELECT reading_set, satellite_id, min(signal_dbm) AS min_signal_dbm, max(signal_dbm) AS max_signal_dbm,
            avg(signal_dbm) AS mean,
            CASE WHEN isfinite(mean) THEN stddev_samp(signal_dbm) FILTER (isfinite(signal_dbm))
                WHEN count(signal_dbm) > 1 THEN 'NaN'::DOUBLE END AS deviation,
            count(*) AS reading_count, min(event_ts) AS window_start, max(event_ts) AS window_end,
            count(*) FILTER (origin = 'retransmit') AS added_readings
        FROM reading_sets
        GROUP BY reading_set, satellite_id
    )
),
dropouts AS (
    SELECT satellite_id, lag(event_ts) OVER (PARTITION BY satellite_id ORDER BY event_ts) AS gap_start,
        event_ts AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM bronze_rows
    WHERE NOT missing_id AND event_ts IS NOT NULL
    QUALIFY gap_seconds > 210
)
