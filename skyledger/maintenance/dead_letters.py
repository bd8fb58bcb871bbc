"""Dead-letter queue for storing and reprocessing quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import SECOND, floor_time, utc_date
from skyledger.functions.values import evaluate_once
from skyledger.operators import curation
from skyledger.operators.joins import distinct_values
from skyledger.operators.rules import failed_codes
from skyledger.sources.mutable import MutableTable, PartitionRewrite
from skyledger.sources.warehouse import Table, Warehouse
from skyledger.telemetry import BRONZE_SCHEMA

_RELEASED_COLUMNS = (
    "satellite_id",
    "subsystem",
    "ground_station_id",
    "battery_voltage",
    "signal_dbm",
)


class DeadLetterQueue:
    """Quarantines invalid rows. Rows that fail only timestamp validation are released with an estimated timestamp."""

    def __init__(self, warehouse: Warehouse):
        self.held = MutableTable(
            warehouse,
            "dead_letters",
            "error_code string, raw_payload string, quarantine_timestamp timestamp, ingestion_date date",
            "Invalid rows, each kept whole as JSON.",
            quality="silver_quarantine",
            partition_by=["ingestion_date"],
        )
        self.released = Table(
            warehouse,
            "released_readings",
            "satellite_id string, subsystem string, ground_station_id string, battery_voltage double, "
            "signal_dbm double, estimated_ts timestamp, error_code string, raw_payload string, replay_no bigint",
            "Rows released from quarantine, timed by their ingestion.",
            quality="silver",
            partition_by=["replay_no"],
        )

    def load(self, bronze: DataFrame) -> None:
        """Quarantine invalid rows from a full bronze table, skipping those already quarantined or released."""
        change_id = self._next_change()
        dead_letters = self._dated(curation.to_quarantine_records(bronze))
        if change_id:
            # The JSON includes lineage, so identical payloads are the same row or duplicates within one file.
            existing_payloads = (
                self.held.read()
                .select("raw_payload")
                .union(self.released.read().select("raw_payload"))
            )
            new_rows = _revalidate_rows(
                dead_letters.select("raw_payload").exceptAll(existing_payloads)
            )
            dead_letters = self._dated(
                new_rows.withColumn("quarantine_timestamp", F.current_timestamp())
            )
        self.held.append(change_id, dead_letters)

    def add(self, bronze: DataFrame) -> None:
        """Quarantine invalid rows from an incremental batch."""
        self.held.append(
            self._next_change(), self._dated(curation.to_quarantine_records(bronze))
        )

    def replay(self) -> DataFrame:
        """Revalidate quarantined rows, release the eligible ones, and return everything released so far.

        Released rows are partitioned by the ID of the change that removes them from quarantine. If that
        change is never committed, the next replay reuses the ID and overwrites the partition.
        """
        replay_no = self.held.next_change()
        releasable = _revalidate_rows(self.held.read()).where(_is_releasable())
        self.released.write_partition(
            replay_no,
            releasable.withColumn(
                "estimated_ts", floor_time("ingestion_timestamp", SECOND)
            ),
        )

        def remove_released(quarantined: DataFrame) -> PartitionRewrite:
            newly_released = self.released.read().where(F.col("replay_no") == replay_no)
            affected_dates = distinct_values(
                newly_released.select(utc_date("estimated_ts").alias("date")), "date"
            )
            remaining = _revalidate_rows(
                quarantined.where(F.col("ingestion_date").isin(affected_dates))
            ).where(~_is_releasable())
            return PartitionRewrite(remaining, may_empty=affected_dates)

        self.held.rewrite(replay_no, remove_released)
        grouped = self.released.read().groupBy(
            *_RELEASED_COLUMNS, "estimated_ts", "error_code"
        )
        return grouped.agg(F.count("*").alias("copies"))

    def _next_change(self) -> int:
        """Return the next change ID, rolling back any incomplete replay under it, whose rows are still quarantined."""
        change_id = self.held.next_change()
        if not self.released.read().where(F.col("replay_no") == change_id).isEmpty():
            self.released.clear_partition(change_id)
        return change_id

    def _dated(self, dead_letters: DataFrame) -> DataFrame:
        return dead_letters.withColumn(
            "ingestion_date", utc_date("ingestion_timestamp")
        ).select(*self.held.schema.names)


def _revalidate_rows(dead_letters: DataFrame) -> DataFrame:
    """Parse each row from its JSON payload and recompute `error_code` with the current validation rules."""
    record = evaluate_once(
        F.from_json("raw_payload", BRONZE_SCHEMA, curation.RAW_PAYLOAD_OPTIONS)
    )
    parsed = curation.parse_bronze(
        dead_letters.withColumn("record", record).select(
            *dead_letters.columns, "record.*"
        )
    )
    return parsed.withColumn("error_code", failed_codes(curation.validation_rules()))


def _is_releasable() -> Column:
    return F.col("error_code").isin(
        curation.MISSING_TIMESTAMP, curation.INVALID_TIMESTAMP
    )
