"""Jobs that write tables and then maintain them: backfill, rollback, retention, compaction and partitioning."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.maintenance import retention, rollback
from skyledger.maintenance.archive import LandingArchive
from skyledger.maintenance.backfill import CuratedStore, MonitorStore, SignalStore
from skyledger.maintenance.dead_letters import DeadLetterQueue
from skyledger.maintenance.satellite_store import SatelliteStore
from skyledger.plans.inputs import job_warehouse, load_readings
from skyledger.sources.dataset import read_bronze, read_table, stream_folder
from skyledger.sources.replay import deliver_rows
from skyledger.sources.scratch import scratch_folder
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.hourly import HourlyReadings
from skyledger.telemetry import LINEAGE, PAYLOAD

RETENTION_RUN_TIME = datetime(2025, 5, 1, tzinfo=UTC)

_DELIVERY_PERIOD = timedelta(minutes=30)
_POLL_INTERVAL = timedelta(milliseconds=50)


def retransmit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge station retransmits into the curated table, inserting only missing rows."""
    store = CuratedStore(job_warehouse(spark))
    store.add(read_bronze(spark, data_dir))
    store.add_retransmits(read_table(spark, data_dir, "station_retransmits"))
    return store.read().select(*PAYLOAD, "event_ts", "origin", "ingestion_timestamp")


def signal_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert retransmitted readings into the stored signal report without rescanning historical signal values."""
    store = SignalStore(job_warehouse(spark))
    store.add(read_bronze(spark, data_dir))
    store.add(read_table(spark, data_dir, "station_retransmits"))
    return store.read()


def monitor_backfill_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill retransmitted readings into the stored voltage monitor, and return the rows that changed."""
    store = MonitorStore(job_warehouse(spark))
    store.add(read_bronze(spark, data_dir))
    return store.add(read_table(spark, data_dir, "station_retransmits"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead-letter table from its JSON, and recover the rows rejected only for their timestamp."""
    dead_letter_queue = DeadLetterQueue(job_warehouse(spark))
    dead_letter_queue.load(read_bronze(spark, data_dir))
    return dead_letter_queue.replay()


def source_file_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back corrupt source files from the curated table, keeping readings that also appear in a valid file."""
    bronze_df = read_bronze(spark, data_dir)
    return rollback.roll_back_corrupt_files(
        rollback.curated_with_lineage(job_warehouse(spark), bronze_df), bronze_df
    )


def retention_expiry(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_RUN_TIME
) -> DataFrame:
    """Apply retention to stored copies of bronze (30 days) and silver (90 days), and count the expired rows."""
    layers = retention.store_layers_by_date(
        job_warehouse(spark), read_bronze(spark, data_dir)
    )
    return retention.apply_retention(layers, now)


def landing_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small landing files into a compressed archive, and return its verified manifest."""
    archive = LandingArchive(job_warehouse(spark))
    archive.pack(read_table(spark, data_dir, "landing_lines"))
    return archive.verify()


def stored_table_compaction(
    spark: SparkSession, data_dir: str, compact_every: int = 4
) -> DataFrame:
    """Compact the files that 30-minute deliveries add to a curated table, while its stream keeps running."""
    bronze_df = read_bronze(spark, data_dir)
    input_dir = scratch_folder(spark, "inbox")
    readings = HourlyReadings(Warehouse.scratch(spark))
    table = readings.table
    query = readings.start(
        stream_folder(spark, input_dir, bronze_df.schema), _POLL_INTERVAL
    )
    try:
        for delivery_count, _ in enumerate(
            deliver_rows(bronze_df, input_dir, _DELIVERY_PERIOD), start=1
        ):
            query.processAllAvailable()
            if delivery_count % compact_every == 0:
                # Retain replaced files for one compaction cycle so that in-flight reads can finish.
                table.release_replaced()
                table.compact()
        table.compact()
    finally:
        query.stop()
    table.release_replaced()
    return table.read().select(*PAYLOAD, "event_ts", *LINEAGE, "stored_file")


def satellite_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings partitioned by satellite, then look up the satellites with the most and fewest readings."""
    store = SatelliteStore(job_warehouse(spark))
    store.write(load_readings(spark, data_dir))
    return store.lookup(store.busiest_and_quietest())
