"""Streaming jobs that read bronze, incrementally update a stored table, and return that table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import HOUR
from skyledger.plans.inputs import job_warehouse
from skyledger.sources.dataset import (
    read_bronze,
    read_table,
    stream_bronze,
    stream_folder,
    stream_table,
)
from skyledger.sources.replay import deliver_rows
from skyledger.sources.scratch import scratch_folder
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.alarms import BatteryAlarms
from skyledger.streaming.retransmits import RetransmitMatches, union_live_and_resent
from skyledger.streaming.sessions import ContactSessions, SilenceAlerts
from skyledger.streaming.upserts import LatestState, LiveVolume
from skyledger.streaming.windows import PlaneHealth, QuarantineRate, SlidingSignal


def stream_quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's throughput and invalid row rate in five-minute windows, alerting on bursts."""
    return QuarantineRate(job_warehouse(spark)).catch_up(stream_bronze(spark, data_dir))


def stream_signal_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each satellite's signal statistics over sliding 15-minute windows."""
    return SlidingSignal(job_warehouse(spark)).catch_up(stream_bronze(spark, data_dir))


def stream_plane_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain battery metrics per orbit plane and 15-minute window, using the satellites reference table."""
    plane_health = PlaneHealth(
        job_warehouse(spark), read_table(spark, data_dir, "satellites")
    )
    return plane_health.catch_up(stream_bronze(spark, data_dir))


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into continuous contacts between a satellite and a station."""
    return ContactSessions(job_warehouse(spark)).catch_up(
        stream_bronze(spark, data_dir)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when no data has arrived from a satellite for ten minutes, even if it never reports again."""
    return SilenceAlerts(job_warehouse(spark)).catch_up(stream_bronze(spark, data_dir))


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear battery alarms from the rolling voltage, with hysteresis to prevent flapping."""
    return BatteryAlarms(job_warehouse(spark)).catch_up(stream_bronze(spark, data_dir))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading for each satellite and subsystem."""
    return LatestState(job_warehouse(spark)).catch_up(stream_bronze(spark, data_dir))


def stream_retransmit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify redundant retransmits: rows that had already arrived live within the preceding hour."""
    combined_df = union_live_and_resent(
        stream_bronze(spark, data_dir),
        stream_table(spark, data_dir, "station_retransmits"),
    )
    return RetransmitMatches(job_warehouse(spark)).catch_up(combined_df)


def volume_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the volume report by upserting the new readings from each hourly delivery."""
    bronze_df = read_bronze(spark, data_dir)
    input_dir = scratch_folder(spark, "inbox")
    report = LiveVolume(Warehouse.scratch(spark))
    for _ in deliver_rows(bronze_df, input_dir, HOUR):
        report.catch_up(stream_folder(spark, input_dir, bronze_df.schema))
    return report.read()
