"""Gold reports and the dashboard datasets derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import dashboard, fleet, reports
from skyledger.plans.inputs import (
    job_warehouse,
    load_invalid_rows,
    load_readings,
    load_voltages,
)
from skyledger.sources.dataset import read_bronze, read_table
from skyledger.sources.scratch import stage

# Stations that have their own column in the heatmap.
HEATMAP_STATIONS = (
    "GS-ARVENNOC",
    "GS-BRISKMOOR",
    "GS-CALDRYTH",
    "GS-DOVRAKKE",
    "GS-ELMIRRAT",
    "GS-FENNVOLD",
    "GS-GORVANTH",
    "GS-HYSKERRA",
)


def telemetry_volume_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return reading counts per satellite and station, highest volume first."""
    return reports.VOLUME_REPORT.refresh(
        job_warehouse(spark), load_readings(spark, data_dir)
    )


def voltage_degradation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return each reading's 50-reading rolling mean voltage and health tier, to spot failing batteries."""
    return reports.VOLTAGE_REPORT.refresh(
        job_warehouse(spark), load_voltages(spark, data_dir)
    )


def signal_strength_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return each satellite's signal statistics and quality tier, lowest minimum signal first."""
    return reports.SIGNAL_REPORT.refresh(
        job_warehouse(spark), load_readings(spark, data_dir)
    )


def subsystem_alert_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return rejected row counts per subsystem and error code, most frequent first."""
    invalid_df = load_invalid_rows(spark, data_dir)
    return reports.ALERT_REPORT.refresh(
        job_warehouse(spark), invalid_df, clock="ingestion_timestamp"
    )


def fleet_heatmap(
    spark: SparkSession, data_dir: str, stations: Sequence[str] = HEATMAP_STATIONS
) -> DataFrame:
    """Pivot reading counts into a satellite-by-station matrix."""
    return dashboard.build_volume_heatmap(
        _load_volume_report(spark, data_dir), stations
    )


def fleet_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, satellites and stations across the fleet."""
    return dashboard.fleet_counters(_load_volume_report(spark, data_dir))


def top_satellites_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top ten satellites by volume, with their share of its traffic."""
    return dashboard.get_top_satellites(stage(_load_volume_report(spark, data_dir)))


def battery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each satellite's rolling voltage to ten-minute min, max and last values, for charting."""
    series = reports.build_voltage_series(load_voltages(spark, data_dir))
    return dashboard.downsample_voltage(reports.with_rolling_voltage(series).rows)


def battery_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each health tier."""
    return dashboard.count_by_health_status(
        reports.voltage_monitor(load_voltages(spark, data_dir))
    )


def battery_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose rolling voltage is critical."""
    return dashboard.critical_readings(
        reports.voltage_monitor(load_voltages(spark, data_dir))
    )


def signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank satellites by their minimum recorded signal strength."""
    return dashboard.rank_by_weakest_signal(
        stage(reports.signal_report(load_readings(spark, data_dir)))
    )


def quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each error code's share and rank among a subsystem's rejected rows."""
    return dashboard.compute_error_breakdown(
        reports.alert_report(load_invalid_rows(spark, data_dir), "ingestion_timestamp")
    )


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected rows and their distinct subsystems, error codes and satellites."""
    alert_counts_df = (
        load_invalid_rows(spark, data_dir)
        .groupBy("subsystem", "error_code", "satellite_id")
        .count()
    )
    return dashboard.quality_counters(
        alert_counts_df.withColumnRenamed("count", "alert_count")
    )


def fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per satellite, including registered ones with no data and unregistered ones with data."""
    return fleet.build_scorecard(
        read_bronze(spark, data_dir), read_table(spark, data_dir, "satellites")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into a cube over station, subsystem and hour, for drill-down."""
    return fleet.build_traffic_cube(load_readings(spark, data_dir))


def _load_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_station(load_readings(spark, data_dir))
