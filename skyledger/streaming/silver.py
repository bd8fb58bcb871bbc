"""Bronze to silver: route invalid rows to quarantine and deduplicate valid rows into the curated table.

The two streams read bronze independently, each with its own checkpoint. Both validate first, so an
invalid row is never dropped as late and never advances the watermark.
"""

import json
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import to_micros, shift_timestamp
from skyledger.functions.values import quoted, concat_as_string
from skyledger.operators import curation
from skyledger.operators.rules import Rule
from skyledger.session import overridden
from skyledger.sources import files
from skyledger.sources.appending import AppendTable
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.intake import PERIOD, IngestConfig
from skyledger.streaming.runner import await_query, for_each_batch
from skyledger.telemetry import METRICS, RECORD_SCHEMA, WATERMARK_DELAY

_log = logging.getLogger(__name__)

STATE_PARTITIONS_SETTING = "spark.skyledger.statePartitions"
# Up to this many partitions, a hot key with a third of all rows costs less than the extra shuffle for salting.
_FEW_PARTITIONS = 16
_SMALL_CLUSTER_CORES = 12
# Spark's initial watermark is the Unix epoch. This offset moves every four-digit year past it.
_CLOCK_SHIFT = timedelta(days=2_000 * 365)
_CURATED = "telemetry_curated"
_LATE_ROWS = "telemetry_late_rows"
_PREFERRED_SETTINGS = {
    # A backlog loads all its deduplication keys into state at once, so state has to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys in state costs a second lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


def deduplicate_stream(
    rows: DataFrame, delay: timedelta = WATERMARK_DELAY, use_salting: bool = True
) -> DataFrame:
    """Keep the first occurrence of each `record_hash` in a stream, and drop rows at or behind the watermark.

    Streaming deduplication has no map-side step, so all duplicates of a payload would go to one task. With
    `use_salting`, a first pass spreads hot keys across tasks and reduces each to one row per input partition.
    """
    watermarked_df = rows.withColumn(
        "_clock", shift_timestamp("event_ts", _CLOCK_SHIFT)
    )
    watermarked_df = watermarked_df.withWatermark(
        "_clock", f"{to_micros(delay)} microseconds"
    )
    if use_salting:
        salted_df = watermarked_df.withColumn("_salt", F.spark_partition_id())
        watermarked_df = salted_df.dropDuplicatesWithinWatermark(
            ["record_hash", "_salt"]
        )
    return watermarked_df.dropDuplicatesWithinWatermark(["record_hash"]).drop(
        "_clock", "_salt"
    )


def _deduplicate_payloads(
    valid_df: DataFrame, delay: timedelta, use_salting: bool
) -> DataFrame:
    """Deduplicate on the serialised payload, then compute the record hash for the remaining rows.

    Hashes do not compress, so they would take several times more shuffle and state space than the payload text.
    """
    keyed_df = valid_df.drop(*METRICS).withColumn(
        "record_hash", concat_as_string(RECORD_SCHEMA.names)
    )
    deduplicated_df = curation.flatten_metrics(
        deduplicate_stream(keyed_df, delay, use_salting)
    )
    return curation.with_record_hash(
        deduplicated_df.select(*map(quoted, valid_df.columns))
    )


class SilverStream:
    """A stream that appends rows exactly once to a table partitioned by ingestion time."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        intake: IngestConfig,
        **table_options,
    ):
        self.intake = intake
        self.rows = intake.with_period(rows)
        self.table = AppendTable(
            warehouse,
            name,
            self.rows.schema,
            partition_by=[PERIOD],
            arrives_in_order=True,
            **table_options,
        )

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, triggering every `interval` if one is given."""
        return for_each_batch(
            self.rows,
            self.table.warehouse.progress(self.table.name),
            self.apply,
            interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, batch_df)

    def catch_up(self) -> int:
        """Process what has arrived since the last run, and return how many rows were dropped as late."""
        return self.record_losses(await_query(self.start()))

    def record_losses(self, query: StreamingQuery) -> int:
        """Return 0, since a stream without a watermark drops no late rows."""
        return 0

    def stream(self) -> DataFrame:
        """Read the target table as a stream."""
        return self.table.stream()


class QuarantineStream(SilverStream):
    """Writes invalid rows to quarantine, setting `quarantine_timestamp` at write time."""

    def __init__(
        self, warehouse: Warehouse, invalid_df: DataFrame, intake: IngestConfig
    ):
        comment = "Rows that failed validation, with their error codes and the whole record as JSON."
        super().__init__(
            warehouse,
            "telemetry_quarantine",
            invalid_df,
            intake,
            comment=comment,
            quality="silver_quarantine",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(
            batch_df.withColumn("quarantine_timestamp", F.lit(self.intake.now())),
            batch_id,
        )


class CuratedStream(SilverStream):
    """Writes the first occurrence of each valid payload and logs how many rows the watermark dropped."""

    def __init__(
        self,
        warehouse: Warehouse,
        valid_df: DataFrame,
        delay: timedelta,
        intake: IngestConfig,
    ):
        self._partitions = warehouse.pinned(
            "state_partitions", _state_partitions(warehouse.spark)
        )
        self._losses = f"{warehouse.folder}/{_LATE_ROWS}"
        self._recorded_up_to = -1
        use_salting = self._partitions > _FEW_PARTITIONS
        # Existing state keyed by hash must keep that key format, or duplicates of earlier rows would be missed.
        is_new_checkpoint = files.is_empty(
            warehouse.spark, warehouse.progress(_CURATED)
        )
        if warehouse.pinned("state_holds_texts", int(is_new_checkpoint)):
            rows = _deduplicate_payloads(valid_df, delay, use_salting)
        else:
            rows = deduplicate_stream(
                curation.with_record_hash(valid_df), delay, use_salting
            )
        comment = "Each valid payload once, with its event time, flat metrics and fingerprint."
        layout = {"compression": "zstd", **intake.satellite_layout}
        super().__init__(
            warehouse,
            _CURATED,
            rows,
            intake,
            comment=comment,
            quality="silver",
            **layout,
        )

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        spark = self.table.spark
        settings = {
            key: value
            for key, value in _PREFERRED_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        settings["spark.sql.shuffle.partitions"] = str(self._partitions)
        # The final no-data micro-batch is needed for this run's watermark to apply to the next run.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "true"
        with overridden(spark, settings):
            return super().start(interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.notes.read(batch_id):
            # This batch is already written, but the state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif self.table.ranges:
            # Computing the ranges takes an extra pass, and stateful operators must run only once per batch.
            batch_df = stage(batch_df)
        super().apply(batch_df, batch_id)

    def record_losses(self, query: StreamingQuery) -> int:
        """Log and return the number of late rows, including duplicates, dropped since the last call."""
        updates = [
            p
            for p in query.recentProgress
            if p.batchId > self._recorded_up_to and "addBatch" in p.durationMs
        ]
        late_count = sum(
            op.numRowsDroppedByWatermark
            for progress in updates
            for op in progress.stateOperators
        )
        if updates:
            last = updates[-1]
            entry = {
                "run_id": query.runId,
                "batch_id": last.batchId,
                "started_at": last.timestamp,
                "late_rows": late_count,
            }
            files.write_text(
                self.table.spark,
                f"{self._losses}/{last.batchId}.json",
                json.dumps(entry),
            )
            self._recorded_up_to = last.batchId
            _log.info("%d rows were dropped as late", late_count)
        return late_count


def late_row_log(warehouse: Warehouse) -> DataFrame:
    """Return the curated stream's late-row counts: one per run with input, or per logging interval of a long run."""
    log_dir = f"{warehouse.folder}/{_LATE_ROWS}"
    files.make_folder(warehouse.spark, log_dir)
    return warehouse.spark.read.json(
        log_dir,
        "run_id string, batch_id bigint, started_at timestamp, late_rows bigint",
    )


def quarantine_stream(
    warehouse: Warehouse,
    bronze: DataFrame,
    extra_rules: Sequence[Rule] = (),
    intake: IngestConfig = IngestConfig(),
) -> QuarantineStream:
    """Build a stateless stream of all invalid bronze rows, including duplicates and late rows."""
    return QuarantineStream(
        warehouse, curation.to_quarantine_records(bronze, extra_rules), intake
    )


def curated_stream(
    warehouse: Warehouse,
    bronze: DataFrame,
    extra_rules: Sequence[Rule] = (),
    delay: timedelta = WATERMARK_DELAY,
    intake: IngestConfig = IngestConfig(),
) -> CuratedStream:
    """Build a deduplicated stream of valid bronze rows. `delay` bounds both allowed lateness and state retention."""
    return CuratedStream(
        warehouse, curation.valid_rows(bronze, extra_rules), delay, intake
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions, by default based on core count rather than input size.

    Every batch opens and commits one state store per partition. On a cluster, the core count at start-up
    is unreliable, so at least a few workers are assumed.
    """
    if configured := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.partition("[")[0] != "local":
        cores = max(cores, _SMALL_CLUSTER_CORES)
    return min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
