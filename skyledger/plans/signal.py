"""Signal strength analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import signal
from skyledger.plans.inputs import load_readings
from skyledger.sources.dataset import read_table


def weakest_signal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakest signal per satellite and hour, with its timestamp, station and the hour's quality tier."""
    return signal.find_weakest_signal_per_hour(load_readings(spark, data_dir))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate signal percentiles per station and hour, to check the quality tiers against real traffic."""
    return signal.estimate_hourly_percentiles(load_readings(spark, data_dir))


def signal_drift_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hour-over-hour drift in each station's signal distribution."""
    return signal.compute_hourly_drift(load_readings(spark, data_dir))


def signal_bias_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose signal strength into a level and an offset to distinguish weak satellites from weak stations."""
    return signal.decompose_signal_bias(
        load_readings(spark, data_dir), read_table(spark, data_dir, "ground_stations")
    )
