"""Landing file ingestion jobs. They replay the recorded `landing_lines` into a landing folder."""

import time
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import pages, raw_lines
from skyledger.analytics.reports import ALERT_REPORT, VOLTAGE_REPORT
from skyledger.functions.json_values import get_json_key, to_json_type
from skyledger.functions.values import quoted
from skyledger.operators import curation
from skyledger.plans.reports import HEATMAP_STATIONS
from skyledger.sources.dataset import read_table
from skyledger.sources.landing import unhidden
from skyledger.sources.replay import (
    ReplayClock,
    land_files,
    land_files_at_once,
    restore_files,
)
from skyledger.sources.scratch import scratch_folder
from skyledger.sources.warehouse import Warehouse, scratch_namespace
from skyledger.streaming.bronze import BronzeIngest
from skyledger.streaming.flow import RunningFlow
from skyledger.streaming.intake import IngestConfig
from skyledger.streaming.medallion import LAYERS, Medallion
from skyledger.streaming.upserts import bucket_count
from skyledger.telemetry import LINEAGE, PAYLOAD, RECORD_SCHEMA

_DELIVERY_PERIOD = timedelta(minutes=30)
_POLL_INTERVAL = timedelta(milliseconds=200)
_REFRESH_PERIOD = timedelta(minutes=15)
# Retention run schedule: the first run time, the interval after it, and the interval between later runs.
_FIRST_RUN = datetime(2025, 4, 2, tzinfo=UTC)
_FIRST_PAUSE = timedelta(days=70)
_LATER_PAUSE = timedelta(days=30)


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from the landing files and return per-table counts."""
    return _run_full_refresh(spark, data_dir).inventory()


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the seven tables after each 30-minute delivery, logging late rows; return the voltage monitor."""
    medallion = _create_scratch_medallion(spark)
    for _ in _deliveries(spark, data_dir, medallion.landing_folder):
        medallion.run_once()
    return medallion.read(VOLTAGE_REPORT.name)


def medallion_continuous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into the seven tables, recovering from one abrupt stop; return the alert report."""
    medallion = _create_scratch_medallion(spark)
    deliveries = _replay_landing_files(spark, data_dir, medallion.landing_folder)
    query = medallion.start(_POLL_INTERVAL)
    try:
        if next(deliveries, None):
            _wait_for_first_bronze_batch(query, medallion)
        # Stop while the first delivery is still being processed and the second has landed but is unread.
        next(deliveries, None)
        query.stop()
        query = medallion.start(_POLL_INTERVAL)
        for _ in deliveries:
            pass
        query.processAllAvailable()
    finally:
        query.stop()
    return medallion.read(ALERT_REPORT.name)


def medallion_report_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports after each 15-minute delivery while the streams keep running; return the refresh log."""
    clock = ReplayClock()
    medallion = _create_scratch_medallion(
        spark,
        by_delivery=True,
        intake=IngestConfig(clock, _REFRESH_PERIOD, bucket_count(spark)),
    )
    query = medallion.start(_POLL_INTERVAL)
    try:
        for _ in land_files_at_once(
            _read_landing_lines(spark, data_dir),
            medallion.landing_folder,
            _REFRESH_PERIOD,
            clock,
        ):
            query.close_delivery()
        query.processAllAvailable()
    finally:
        query.stop()
    return medallion.refresh_log()


def medallion_live_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention before each of several runs spaced months apart, and return table statistics per run."""
    clock, table_stats = ReplayClock(_FIRST_RUN), []
    medallion = _create_scratch_medallion(spark, intake=IngestConfig(clock))
    for run_no, _ in enumerate(
        _deliveries(spark, data_dir, medallion.landing_folder), start=1
    ):
        expired_counts = {
            LAYERS[layer]: row_count for layer, row_count in medallion.expire().items()
        }
        medallion.run_once()
        mean_voltages = {
            VOLTAGE_REPORT.name: medallion.read(VOLTAGE_REPORT.name)
            .agg(F.avg("rolling_avg_voltage"))
            .first()[0]
        }
        for table, *counts in medallion.inventory().drop("quality").collect():
            table_stats.append(
                (
                    run_no,
                    table,
                    *counts,
                    expired_counts.get(table),
                    mean_voltages.get(table),
                )
            )
        clock.now += _FIRST_PAUSE if run_no == 1 else _LATER_PAUSE
    return spark.createDataFrame(
        table_stats,
        "run_no int, table_name string, row_count bigint, records bigint, satellites bigint, rows_expired bigint, "
        "mean_rolling_voltage double",
    )


def medallion_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables, then return all metrics for the four dashboard pages from the stored reports."""
    namespace = _run_full_refresh(spark, data_dir).namespace
    return pages.unpivot_pages(
        pages.build_page_datasets(spark, namespace, HEATMAP_STATIONS)
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into bronze, and return each line's pinned schema fields and lineage columns."""
    ingest = _ingest(spark)
    restore_files(_read_landing_lines(spark, data_dir), ingest.landing_folder)
    return curation.flatten_metrics(ingest.catch_up()).select(*PAYLOAD, *LINEAGE)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new JSON fields to the bronze and silver schemas; report each one's first delivery and completeness."""
    medallion = _create_scratch_medallion(spark, refresh_reports=False)
    first_seen: dict[str, datetime] = {}
    for delivery_time in _deliveries(spark, data_dir, medallion.landing_folder):
        medallion.run_once()
        for name in medallion.fields().names:
            first_seen.setdefault(name, delivery_time)

    column_stats = [
        F.struct(
            F.lit(get_json_key(field)),
            F.lit(to_json_type(field.dataType)),
            F.lit(first_seen[field.name]),
            F.count(quoted(field.name)),
            F.count("*") - F.count(quoted(field.name)),
        )
        for field in medallion.fields()[len(RECORD_SCHEMA) :]
    ]
    schema = "column_name string, kind string, first_delivery timestamp, filled_rows bigint, null_rows bigint"
    stats_df = medallion.read("bronze_telemetry").agg(
        F.array(*column_stats).cast(f"array<struct<{schema}>>").alias("added")
    )
    return stats_df.select(F.inline("added"))


def station_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder in which station subfolders appear over time, and return counts per folder."""
    ingest = _ingest(spark)
    for _ in _replay_landing_files(spark, data_dir, ingest.landing_folder):
        ingest.catch_up()
    folder = F.col("folder")
    return (
        ingest.read()
        .withColumn("folder", F.regexp_extract("_source_file", r"(?s)^(.*)/", 1))
        .groupBy(folder)
        .agg(
            F.count_distinct("_source_file").alias("files"),
            F.count("*").alias("row_count"),
            F.count_distinct("satellite_id").alias("satellites"),
            F.count_if(
                (folder != "") & ~folder.eqNullSafe(F.col("ground_station_id"))
            ).alias("foreign_rows"),
        )
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the landing lines, and count how often it is present, null or mistyped."""
    return raw_lines.profile_json_fields(
        _repartition_across_cores(_read_raw_lines(spark, data_dir))
    )


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing lines that violate the pinned schema, including their full text for recovery."""
    return raw_lines.find_schema_violations(
        _repartition_across_cores(_read_raw_lines(spark, data_dir))
    )


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_raw_lines(spark, data_dir).withColumn(
        "file_path", unhidden(F.col("file_path"))
    )


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition input that has too few partitions, since parsing a line costs far more than shuffling it."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "file_path", "line_no")
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _deliveries(
    spark: SparkSession, data_dir: str, landing_folder: str
) -> Iterator[datetime]:
    return land_files_at_once(
        _read_landing_lines(spark, data_dir), landing_folder, _DELIVERY_PERIOD
    )


def _replay_landing_files(
    spark: SparkSession, data_dir: str, landing_folder: str
) -> Iterator[datetime]:
    return land_files(
        _read_landing_lines(spark, data_dir), landing_folder, _DELIVERY_PERIOD
    )


def _ingest(spark: SparkSession) -> BronzeIngest:
    return BronzeIngest(Warehouse.scratch(spark), scratch_folder(spark, "landing"))


def _create_scratch_medallion(
    spark: SparkSession, **options: bool | IngestConfig
) -> Medallion:
    return Medallion(
        spark,
        scratch_folder(spark, "landing"),
        scratch_folder(spark, "tables"),
        scratch_namespace(),
        **options,
    )


def _run_full_refresh(spark: SparkSession, data_dir: str) -> Medallion:
    medallion = _create_scratch_medallion(spark)
    restore_files(_read_landing_lines(spark, data_dir), medallion.landing_folder)
    medallion.full_refresh()
    return medallion


def _wait_for_first_bronze_batch(query: RunningFlow, medallion: Medallion) -> None:
    """Block until bronze has ingested a batch, without waiting for silver and gold to process it."""
    while query.isActive and not medallion.has_ingested():
        time.sleep(_POLL_INTERVAL.total_seconds())
    if error := query.exception():
        raise error
