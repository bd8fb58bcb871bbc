"""Battery voltage analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import battery, levels
from skyledger.plans.inputs import (
    job_warehouse,
    load_readings,
    load_timed_readings,
    load_voltages,
)
from skyledger.sources.warehouse import publish


def health_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each satellite's battery health history with validity intervals (SCD Type 2)."""
    periods_df = battery.compute_health_periods(load_voltages(spark, data_dir))
    comment = (
        "Periods of equal battery health; each satellite's current one has no valid_to."
    )
    return publish(job_warehouse(spark), "health_status_history", periods_df, comment)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of identical voltage, which indicate a stuck sensor but pass the range check."""
    return battery.detect_stuck_voltage(load_readings(spark, data_dir))


def voltage_time_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling voltage statistics over 50 minutes rather than 50 readings, so a dropout empties the window."""
    return battery.compute_windowed_voltage_stats(load_readings(spark, data_dir))


def voltage_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each satellite's voltage to one-minute intervals, interpolating across short dropouts only."""
    return battery.resample_voltage(load_readings(spark, data_dir))


def voltage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag voltages that are in range but deviate sharply from the satellite's recent baseline."""
    return battery.detect_voltage_spikes(load_voltages(spark, data_dir))


def battery_time_to_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each satellite's voltage trend to estimate the hours until it becomes critical."""
    return battery.estimate_time_to_critical(load_timed_readings(spark, data_dir))


def voltage_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each satellite's baseline voltage range by sigma clipping until no outliers remain."""
    return levels.compute_sigma_clipped_baseline(load_readings(spark, data_dir))


def voltage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each satellite's voltage at change points to identify when cells failed or degraded."""
    return levels.find_steady_segments(load_readings(spark, data_dir))
