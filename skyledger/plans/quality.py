"""Jobs that audit data quality and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import lateness, quality, sketches
from skyledger.operators import curation
from skyledger.plans.inputs import job_warehouse, load_invalid_rows, load_timed_readings
from skyledger.sources.dataset import read_bronze, read_table
from skyledger.sources.warehouse import publish


def fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, rule failures and duplicates per source file, to trace error bursts to a file."""
    return quality.count_rule_failures(read_bronze(spark, data_dir))


def extended_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run stricter validation rules to show which currently valid rows they would reject."""
    satellites_df, stations_df = (
        read_table(spark, data_dir, name) for name in ("satellites", "ground_stations")
    )
    return quality.find_rule_warnings(
        read_bronze(spark, data_dir),
        satellites_df,
        stations_df,
        quality.get_warning_rules(),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payload field per ingestion hour to reveal data drift."""
    return quality.profile_columns(read_bronze(spark, data_dir))


def subsystem_rule_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which subsystems fail a rule more often than expected from their share of traffic."""
    return quality.compute_rule_association(read_bronze(spark, data_dir))


def quarantine_last_good_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejected voltage to the previous and next valid readings, to tell a glitch from a failing battery."""
    return quality.find_nearest_valid_readings(read_bronze(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 rejected rows per error code for manual review."""
    return quality.sample_by_error_code(load_invalid_rows(spark, data_dir))


def approx_affected_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct satellites with rejected rows by hour, by subsystem and fleet-wide, from stored sketches."""
    hourly_sketches_df = sketches.build_satellite_sketches(
        load_invalid_rows(spark, data_dir)
    )
    comment = "A mergeable sketch of the satellites with rejected rows, per subsystem and hour."
    return sketches.affected_satellites(
        publish(job_warehouse(spark), "satellite_sketches", hourly_sketches_df, comment)
    )


def approx_noisy_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter satellites among rejected rows without keeping a counter per satellite."""
    return sketches.find_heavy_hitter_satellites(load_invalid_rows(spark, data_dir))


def retransmit_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check retransmits against a stored Bloom filter, so definitely new payloads skip the history lookup."""
    bloom_filter_df = sketches.build_payload_bloom_filter(read_bronze(spark, data_dir))
    stored_filter_df = publish(
        job_warehouse(spark),
        "known_payloads",
        bloom_filter_df,
        "A Bloom filter of all curated payloads.",
    )
    return sketches.probe_payload_bloom_filter(
        curation.readings(read_table(spark, data_dir, "station_retransmits")),
        stored_filter_df,
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hourly delivery by counting every row as quarantined, late, duplicate or curated."""
    return lateness.reconcile_deliveries(read_bronze(spark, data_dir))


def arrival_lag_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each station's arrival lag and how often its readings arrive out of order."""
    return lateness.compute_arrival_lag(load_timed_readings(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate watermark delays on recorded traffic to compare dropped readings with deduplication state size."""
    return lateness.simulate_watermark_delays(read_bronze(spark, data_dir))


def duplicate_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's delay between first arrivals and their duplicates, to size the deduplication window."""
    return lateness.compute_duplicate_delays(read_bronze(spark, data_dir))


def satellite_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate satellite clock skew; a fast clock makes the watermark drop other satellites' readings."""
    return lateness.estimate_clock_offsets(load_timed_readings(spark, data_dir))


def watermark_poisoning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify satellites whose future-dated rows advanced the watermark, and count readings dropped as a result."""
    return lateness.detect_watermark_poisoning(load_timed_readings(spark, data_dir))
