"""Backfill existing tables with rows retransmitted by ground stations.

Each class uses `add` for both the initial load and incremental loads. Payloads are deduplicated
against its ledger, so `add` is idempotent. After a failure, retry the failed call before making
any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.reports import (
    MONITOR_COLUMNS,
    SIGNAL_MOMENTS,
    pool_signal_moments,
    format_signal_report,
    compute_signal_moments,
    with_rolling_voltage,
)
from skyledger.functions.times import utc_date
from skyledger.operators import curation
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series
from skyledger.sources.appending import AppendTable
from skyledger.sources.layout import find_bulk_partitions
from skyledger.sources.mutable import MutableTable
from skyledger.sources.scratch import stage, stage_compressed
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ledger import Ledger, RollingLedger
from skyledger.streaming.upserts import satellite_bucket
from skyledger.telemetry import READING_ORDER


class CuratedStore:
    """Maintains the curated table and a quarantine table for invalid retransmitted rows."""

    def __init__(self, warehouse: Warehouse):
        self.ledger = Ledger(warehouse, "merged_readings")
        self.quarantine = AppendTable(
            warehouse,
            "retransmit_quarantine",
            "error_code string, raw_payload string, quarantine_timestamp timestamp, ingestion_date date",
            "Resent rows that failed validation.",
            quality="silver_quarantine",
            partition_by=["ingestion_date"],
        )

    def add(self, bronze: DataFrame, origin: str = "live") -> None:
        """Insert valid payloads not already in the table, tagged with their `origin`."""
        self.ledger.admit(bronze, self.ledger.table.next_batch(), origin)

    def add_retransmits(self, bronze: DataFrame) -> None:
        """Insert missing payloads, and quarantine invalid rows not already quarantined by an earlier merge."""
        self.add(bronze, origin="retransmit")
        rejected = curation.to_quarantine_records(bronze)
        batch_id = self.quarantine.next_batch()
        if batch_id:
            # The JSON includes lineage, which distinguishes a retried merge from a repeated transmission.
            existing_payloads = stage(
                self.quarantine.read().select("raw_payload").distinct()
            )
            rejected = lookup_join(
                rejected, existing_payloads, ["raw_payload"], "left_anti"
            )
        self.quarantine.append(
            batch_id,
            rejected.withColumn("ingestion_date", utc_date("ingestion_timestamp")),
        )

    def read(self) -> DataFrame:
        return self.ledger.table.read()


class SignalStore:
    """Maintains the signal report, storing unrounded moments to support incremental updates."""

    def __init__(self, warehouse: Warehouse):
        self._bucket = satellite_bucket(warehouse)
        self.ledger = Ledger(warehouse, "signal_readings")
        self.table = MutableTable(
            warehouse,
            "signal_report",
            "satellite_id string, min_signal_dbm double, avg_signal_dbm double, max_signal_dbm double, "
            "reading_count bigint, window_start timestamp, window_end timestamp, signal_stddev double, "
            "signal_quality string, added_readings bigint, "
            "signal_count bigint, signal_mean double, signal_squares double, bucket int",
            "Signal statistics of each satellite, and its readings added since the first load.",
            partition_by=["bucket"],
        )

    def add(self, bronze: DataFrame) -> None:
        """Upsert statistics for satellites with new readings in the given bronze rows."""
        change_id = self.table.next_change()
        new_moments = compute_signal_moments(self.ledger.admit(bronze, change_id))
        new_moments = new_moments.withColumn(
            "added_readings",
            F.col("reading_count") if change_id else F.lit(0).cast("long"),
        )
        self.table.upsert(
            change_id, self._present(new_moments), ["satellite_id"], self._combine
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*SIGNAL_MOMENTS, "bucket")

    def _present(self, moments: DataFrame) -> DataFrame:
        return format_signal_report(
            moments, "added_readings", *SIGNAL_MOMENTS
        ).withColumn("bucket", self._bucket)

    def _combine(self, partial_moments: DataFrame) -> DataFrame:
        return self._present(
            pool_signal_moments(
                partial_moments, F.sum("added_readings").alias("added_readings")
            )
        )


class MonitorStore:
    """Maintains the rolling voltage monitor, recomputing history only around late-arriving readings."""

    def __init__(self, warehouse: Warehouse):
        self.ledger = RollingLedger(warehouse, "monitor_readings")
        self.table = MutableTable(
            warehouse,
            "voltage_monitor",
            "satellite_id string, event_ts timestamp, battery_voltage double, rolling_avg_voltage double, "
            "health_status string, ground_station_id string, event_hour int",
            "Each reading with its 50-reading mean voltage and health tier.",
            partition_by=["event_hour"],
            compression="zstd",
        )

    def add(self, bronze: DataFrame) -> DataFrame:
        """Ingest new readings, and return the monitor rows whose window frame contains any of them."""
        change_id = self.table.next_change()
        self.ledger.admit(bronze, change_id)
        affected_hours, readings = self.ledger.around(change_id, to_the_end=False)
        readings = stage_compressed(readings)
        series = Series.of(readings, ["satellite_id"], [*READING_ORDER, "is_new"])
        recomputed = with_rolling_voltage(
            series, added_in_frame=F.count_if("is_new")
        ).rows.where(~F.col("is_lead_in"))
        if change_id:
            # Both the merge and the caller read the recomputed rows, and staging them is cheaper than sorting twice.
            recomputed = stage_compressed(
                recomputed.select(*MONITOR_COLUMNS, "event_hour", "added_in_frame")
            )
        self.table.merge(
            change_id,
            lambda _: (affected_hours, recomputed),
            find_bulk_partitions(readings, "event_hour"),
        )
        return recomputed.where(F.col("added_in_frame") > 0).select(
            *MONITOR_COLUMNS, "added_in_frame"
        )
