"""Jobs that analyze contacts and dropouts between satellites and ground stations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import contacts, dropouts
from skyledger.plans.inputs import load_readings
from skyledger.sources.dataset import read_bronze, read_table


def dropout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every silence in which a satellite missed at least three one-minute reports."""
    return dropouts.find_satellite_gaps(read_bronze(spark, data_dir))


def dropout_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dropouts that propagate along an orbit plane into incidents, and identify each incident's origin."""
    return dropouts.group_dropouts_into_incidents(
        dropout_gaps(spark, data_dir), read_table(spark, data_dir, "satellites")
    )


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered satellite's share of minutes with valid telemetry, and its longest gap."""
    return dropouts.compute_availability(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "satellites")
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a station delivered no fresh data, and count the rows it backfilled afterwards."""
    retransmits_df, stations_df = (
        read_table(spark, data_dir, name)
        for name in ("station_retransmits", "ground_stations")
    )
    return dropouts.detect_station_outages(
        read_bronze(spark, data_dir), retransmits_df, stations_df
    )


def station_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count satellite handovers between stations and measure their duration."""
    return contacts.handovers(load_readings(spark, data_dir))


def visibility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned visibility window with the readings received in it to identify unused contacts."""
    usage_df = contacts.window_usage(
        load_readings(spark, data_dir),
        read_table(spark, data_dir, "visibility_windows"),
    )
    return usage_df.select(
        "window_id", "status", "readings", "first_heard", "last_heard", "avg_signal_dbm"
    )


def off_schedule_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that fall outside the planned visibility windows for their satellite and station."""
    return contacts.off_schedule(
        load_readings(spark, data_dir),
        read_table(spark, data_dir, "visibility_windows"),
    )


def station_planned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hourly peak of concurrent visibility windows, for capacity planning."""
    return contacts.planned_load(read_table(spark, data_dir, "visibility_windows"))
