"""Incremental updates, full refresh, retention and serving for a fleet's seven medallion tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.analytics.pages import build_page_datasets
from skyledger.analytics.reports import REPORTS, get_source_row_count
from skyledger.functions.times import to_micros
from skyledger.operators.rules import Rule
from skyledger.sources import files
from skyledger.sources.appending import BatchCommitLog
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.bronze import BronzeIngest
from skyledger.streaming.deliveries import REFRESH_LOG, DeliveryFlow
from skyledger.streaming.expiry import RetentionCleanup
from skyledger.streaming.flow import Flow, RunningFlow
from skyledger.streaming.gold import INTERNAL_COLUMNS
from skyledger.streaming.intake import PERIOD, IngestConfig
from skyledger.streaming.silver import late_row_log
from skyledger.telemetry import RETENTION, WATERMARK_DELAY

LAYERS = {
    "bronze": "bronze_telemetry",
    "quarantine": "telemetry_quarantine",
    "curated": "telemetry_curated",
}
_REPORTS = tuple(report.name for report in REPORTS)
TABLES = (*LAYERS.values(), *_REPORTS)

_GENERATION = "generation-"
_COMPLETE = "_complete"


@dataclass
class Medallion:
    """Keeps the seven tables of `namespace`, stored under `folder`, up to date with a landing folder.

    Each step resumes after an interruption and skips completed work. Run only one writer per folder at a time.
    If `refresh_reports` is disabled, the reports stay stale until a run enables it.

    If `by_delivery` is enabled, the reports refresh and log their changes once per run or call to
    `RunningFlow.close_delivery`. The first run pins `by_delivery` and `intake.period` until a full refresh.
    """

    spark: SparkSession
    landing_folder: str
    folder: str
    namespace: str
    watermark_delay: timedelta = WATERMARK_DELAY
    extra_rules: Sequence[Rule] = ()
    max_files_per_batch: int | None = None
    refresh_reports: bool = True
    by_delivery: bool = False
    intake: IngestConfig = IngestConfig()

    def run_once(self) -> int:
        """Take the files that have landed since the last run; return how many rows were dropped as late."""
        return self._resumed().catch_up(self.refresh_reports)

    def start(self, interval: timedelta = timedelta(seconds=5)) -> RunningFlow:
        """Run continuously until the returned flow is stopped. Awaiting the flow raises any query failure."""
        return RunningFlow(self._resumed(), interval, self.refresh_reports)

    def full_refresh(self) -> None:
        """Rebuild every table from all landing files as a single backlog, so no rows are dropped as late.

        The rebuild writes to a new generation folder, and the catalog switches to it only on completion. Until
        then, or on failure, readers see the previous tables. Older generations are not deleted automatically.
        """
        generations = self._generations()
        folder = self._generation_folder(max(generations, default=-1) + 1)
        namespace = f"{self.namespace}_rebuild" if generations else self.namespace
        self._flow(Warehouse(self.spark, folder, namespace)).catch_up(
            self.refresh_reports
        )
        files.write_text(self.spark, f"{folder}/{_COMPLETE}")
        self._declared()

    def expire(
        self,
        now: datetime | None = None,
        retention: Mapping[str, timedelta] = RETENTION,
    ) -> dict[str, int]:
        """Delete rows ingested before their layer's retention cutoff, and return the deleted row count per layer.

        Afterwards, the reports match a rebuild from the remaining rows. Landing files are not read or modified.
        """
        now = now or self.intake.now()
        if now.tzinfo is None:
            raise ValueError("the expiry time needs a time zone")
        return RetentionCleanup(self._flow(self._warehouse())).run(
            {layer: now - retention[layer] for layer in LAYERS}
        )

    def read(self, table: str) -> DataFrame:
        return (
            self._declared()
            .read(table)
            .drop(*(INTERNAL_COLUMNS if table in _REPORTS else [PERIOD]))
        )

    def fields(self) -> StructType:
        """Return the schema of the landing fields stored in bronze."""
        return BronzeIngest.saved_fields(self._warehouse())

    def has_ingested(self) -> bool:
        return BatchCommitLog(self._warehouse(), LAYERS["bronze"]).read(0) is not None

    def late_rows(self) -> DataFrame:
        """Return the number of rows each run dropped as late. These rows remain in bronze."""
        return late_row_log(self._warehouse())

    def refresh_log(self) -> DataFrame:
        """Return the changes each refresh made to each report. Applies only in `by_delivery` mode."""
        return self.read(REFRESH_LOG).drop("delivery_date")

    def dashboard(self, stations: Sequence[str]) -> dict[str, DataFrame]:
        """Return the eight datasets from `build_page_datasets` by name, registering the tables first if needed."""
        pages = build_page_datasets(self.spark, self._declared().namespace, stations)
        return {
            name: df for datasets in pages.values() for name, df in datasets.items()
        }

    def inventory(self) -> DataFrame:
        """Return one row per stored table with its quality tag and its row, source record and satellite counts."""
        warehouse = self._declared()

        def summarize_table(table: str) -> DataFrame:
            df = warehouse.read(table)
            satellite_count = (
                F.count_distinct("satellite_id")
                if "satellite_id" in df.columns
                else F.lit(None)
            )
            return df.agg(
                F.lit(table).alias("table_name"),
                F.lit(warehouse.properties(table)["quality"]).alias("quality"),
                F.count("*").alias("row_count"),
                F.zeroifnull(
                    F.sum(get_source_row_count(df) if table in _REPORTS else F.lit(1))
                ).alias("records"),
                satellite_count.cast("long").alias("satellites"),
            )

        return reduce(DataFrame.union, map(summarize_table, TABLES))

    def _flow(self, warehouse: Warehouse) -> Flow:
        period = timedelta(
            microseconds=warehouse.pinned(
                "ingestion_period", to_micros(self.intake.period)
            )
        )
        ingest_config = replace(self.intake, period=period)
        ingest = BronzeIngest(
            warehouse, self.landing_folder, self.max_files_per_batch, ingest_config
        )
        flow_class = (
            DeliveryFlow
            if warehouse.pinned("by_delivery", int(self.by_delivery))
            else Flow
        )
        return flow_class(ingest, self.extra_rules, self.watermark_delay)

    def _resumed(self) -> Flow:
        """Return the current flow after completing any interrupted retention cleanup."""
        flow = self._flow(self._warehouse())
        RetentionCleanup(flow).finish_pending()
        return flow

    def _declared(self) -> Warehouse:
        """Register the current tables if they are new or the catalog did not persist from the previous session."""
        warehouse = self._warehouse()
        if not all(map(warehouse.has_table, TABLES)):
            self._flow(warehouse)
        return warehouse

    def _warehouse(self) -> Warehouse:
        """Return the warehouse for the latest completed generation, falling back to generation 0."""
        folders = map(
            self._generation_folder, sorted(self._generations(), reverse=True)
        )
        completed_folders = (
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{_COMPLETE}")
        )
        return Warehouse(
            self.spark,
            next(completed_folders, self._generation_folder(0)),
            self.namespace,
        )

    def _generations(self) -> list[int]:
        names = files.list_children(self.spark, self.folder)
        return [
            int(name.removeprefix(_GENERATION))
            for name in names
            if name.startswith(_GENERATION)
        ]

    def _generation_folder(self, generation: int) -> str:
        return f"{self.folder}/{_GENERATION}{generation}"
