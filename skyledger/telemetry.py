"""Telemetry schemas, validation ranges and fleet health thresholds."""

from datetime import timedelta

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields a satellite sends. Their types are fixed, not inferred from the landing files.
RECORD_SCHEMA = StructType(
    [
        StructField("satellite_id", StringType()),
        StructField("event_timestamp", StringType()),
        StructField("subsystem", StringType()),
        StructField("ground_station_id", StringType()),
        StructField(
            "metrics",
            StructType(
                [
                    StructField("battery_voltage", DoubleType()),
                    StructField("signal_dbm", DoubleType()),
                ]
            ),
        ),
    ]
)
LINEAGE_SCHEMA = StructType(
    [
        StructField("ingestion_timestamp", TimestampType()),
        StructField("_source_file", StringType()),
    ]
)
BRONZE_SCHEMA = StructType([*RECORD_SCHEMA, *LINEAGE_SCHEMA])

# DDL schemas for a flattened payload, and for a reading with the lineage of its first occurrence.
PAYLOAD_COLUMNS = (
    "satellite_id string, event_timestamp string, subsystem string, ground_station_id string, "
    "battery_voltage double, signal_dbm double"
)
READING_COLUMNS = f"{PAYLOAD_COLUMNS}, event_ts timestamp, ingestion_timestamp timestamp, _source_file string"

TEXT_FIELDS = ("satellite_id", "event_timestamp", "subsystem", "ground_station_id")
METRICS = ("battery_voltage", "signal_dbm")
# The record with `metrics` flattened. Rows that match on these columns are duplicates.
PAYLOAD = TEXT_FIELDS + METRICS
LINEAGE = tuple(LINEAGE_SCHEMA.names)
# Composite key for a link between a satellite and a ground station.
LINK = ("satellite_id", "ground_station_id")

SUBSYSTEMS = ("POWER", "COMMS", "THERMAL", "ATTITUDE", "PROPULSION", "PAYLOAD")

# Plausible value ranges, with inclusive bounds.
VOLTAGE_RANGE = (0.0, 50.0)
SIGNAL_RANGE = (-120.0, -30.0)

# Tiers from worst to best, mapped to their exclusive upper bounds. The best tier is unbounded.
CRITICAL_VOLTS = 25.0
HEALTH_TIERS = {"CRITICAL": CRITICAL_VOLTS, "WARNING": 30.0, "NOMINAL": None}
SIGNAL_TIERS = {"POOR": -100.0, "FAIR": -80.0, "GOOD": -60.0, "EXCELLENT": None}

# Row count and sort order of the per-satellite rolling voltage window.
ROLLING_READINGS = 50
READING_ORDER = ("event_ts", "battery_voltage", "ground_station_id")

# How far a reading may lag the fleet's latest event time before it counts as late.
WATERMARK_DELAY = timedelta(minutes=10)
# An event time more than this far ahead of its ingestion time indicates clock skew.
CLOCK_TOLERANCE = timedelta(minutes=10)
# An offset this large, in either direction, indicates a clock fault rather than a delay or an outage.
CLOCK_FAULT = timedelta(hours=24)

# Retention period per layer, measured from ingestion time.
RETENTION = {
    "bronze": timedelta(days=30),
    "quarantine": timedelta(days=90),
    "curated": timedelta(days=90),
}
