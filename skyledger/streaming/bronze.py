"""Ingest landing files into bronze: each line exactly once, typed but unvalidated, with lineage columns."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.sources import landing
from skyledger.sources.appending import AppendTable, BatchCommitLog
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.intake import PERIOD, IngestConfig
from skyledger.streaming.runner import await_query, for_each_batch
from skyledger.telemetry import LINEAGE_SCHEMA, RECORD_SCHEMA

_NAME = "bronze_telemetry"


class BronzeIngest:
    """Appends each new landing file to the bronze table, evolving the schema as new fields appear.

    The schema is inferred from the batch being parsed, so no file can arrive between inference and
    parsing. `fields` holds the predefined fields followed by those discovered so far, and is saved with each batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_folder: str,
        max_files_per_batch: int | None = None,
        intake: IngestConfig = IngestConfig(),
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing_folder = landing_folder
        self.max_files_per_batch = max_files_per_batch
        self.intake = intake
        self._declare(self.saved_fields(warehouse))
        self.last_batch = self.table.notes.count() - 1

    @staticmethod
    def saved_fields(warehouse: Warehouse) -> StructType:
        commit_log = BatchCommitLog(warehouse, _NAME)
        last_commit = commit_log.read(commit_log.count() - 1)
        return (
            StructType.fromJson(last_commit["fields"]) if last_commit else RECORD_SCHEMA
        )

    def start(
        self,
        interval: timedelta | None = None,
        before_publish: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start ingestion. `before_publish` runs once a batch's schema is known, before its rows become visible."""

        def process_batch(lines_df: DataFrame, batch_id: int) -> None:
            schema = landing.evolve_schema(lines_df, self.fields)
            if schema != self.fields:
                self._declare(schema)
            now = self.intake.now()
            with_source_df = landing.with_source_file(lines_df, self.landing_folder)
            parsed_df = self.intake.with_period(
                landing.parse_lines(with_source_df, schema, now)
            )
            self.table.append(
                batch_id,
                parsed_df,
                before_publish,
                fields=schema.jsonValue(),
                ingested_at=now.isoformat(),
            )
            self.last_batch = batch_id

        lines_df = landing.stream_lines(
            self.spark, self.landing_folder, self.max_files_per_batch
        )
        return for_each_batch(
            lines_df, self.warehouse.progress(_NAME), process_batch, interval
        )

    def run_once(self) -> None:
        """Ingest the files that have landed since the last run."""
        with landing.small_file_settings(self.spark):
            await_query(self.start())

    def catch_up(self) -> DataFrame:
        """Ingest any new files and return the bronze table."""
        self.run_once()
        return self.read()

    def read(self) -> DataFrame:
        return self.table.read().drop(PERIOD)

    def stream(self) -> DataFrame:
        """Read the bronze table as a stream, using its current schema."""
        return self.table.stream()

    def _declare(self, schema: StructType) -> None:
        self.fields = schema
        self.table = AppendTable(
            self.warehouse,
            _NAME,
            StructType([*schema, *LINEAGE_SCHEMA]).add(PERIOD, "long"),
            "Every landed line, typed but unchecked, with its ingestion time and source file.",
            quality="bronze",
            partition_by=[PERIOD],
            arrives_in_order=True,
        )
