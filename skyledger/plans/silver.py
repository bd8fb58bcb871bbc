"""Bronze-to-silver jobs: quarantine, and deduplication under each late-data policy."""

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.analytics import quality
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators import curation
from skyledger.plans.inputs import job_warehouse, load_readings
from skyledger.sources.dataset import read_bronze, stream_bronze, stream_folder
from skyledger.sources.replay import deliver_rows
from skyledger.sources.scratch import scratch_folder
from skyledger.sources.warehouse import Warehouse, publish
from skyledger.streaming.ledger import LateAcceptingCuration
from skyledger.streaming.silver import curated_stream, quarantine_stream
from skyledger.telemetry import LINEAGE, PAYLOAD


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid rows into the dead-letter table, each with all its error codes and its raw JSON payload."""
    stream = quarantine_stream(job_warehouse(spark), stream_bronze(spark, data_dir))
    stream.catch_up()
    quarantined_df = curation.flatten_metrics(stream.table.read())
    return quarantined_df.select(
        *PAYLOAD, *LINEAGE, "error_code", "raw_payload", "quarantine_timestamp"
    )


def telemetry_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid rows into the curated table, deduplicating by payload hash."""
    stream = curated_stream(job_warehouse(spark), stream_bronze(spark, data_dir))
    stream.catch_up()
    return stream.table.read().select(*PAYLOAD, *LINEAGE, "event_ts", "record_hash")


def curated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history in one batch, returning each reading with its first arrival and occurrence count."""
    return curation.readings_with_lineage(read_bronze(spark, data_dir))


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate hourly deliveries with a watermark, restarting for each, and record how many late rows were dropped."""
    bronze_df = read_bronze(spark, data_dir)
    input_dir = scratch_folder(spark, "inbox")
    warehouse = Warehouse.scratch(spark)
    stream = curated_stream(
        warehouse, stream_folder(spark, input_dir, bronze_df.schema)
    )
    dropped_counts = [
        (delivery, stream.catch_up())
        for delivery in deliver_rows(bronze_df, input_dir, HOUR)
    ]
    report_df = spark.createDataFrame(
        dropped_counts, "delivery timestamp, late_rows bigint"
    )
    publish(
        warehouse,
        "late_rows",
        report_df,
        "Rows that each delivery lost to the watermark.",
    )
    return stream.table.read().select(*PAYLOAD, "event_ts", _delivery_hour())


def stream_late_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate hourly deliveries without dropping late rows, at the cost of allowing late duplicates."""
    bronze_df = read_bronze(spark, data_dir)
    input_dir = scratch_folder(spark, "inbox")
    curated = LateAcceptingCuration(Warehouse.scratch(spark))
    for _ in deliver_rows(bronze_df, input_dir, HOUR):
        curated.catch_up(stream_folder(spark, input_dir, bronze_df.schema))
    return curated.read().select(*PAYLOAD, "event_ts", _delivery_hour(), "is_late")


def cross_station_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings of the same event that have different payload hashes, and flag voltage conflicts."""
    return quality.deduplicate_by_strongest_signal(load_readings(spark, data_dir))


def _delivery_hour() -> Column:
    return floor_time("ingestion_timestamp", HOUR).alias("delivery")
