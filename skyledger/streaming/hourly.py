"""A curated table for time-range queries that can be compacted while its stream is running."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import epoch_hour
from skyledger.operators import curation
from skyledger.operators.joins import distinct_values
from skyledger.sources.compacting import ROWS_PER_FILE, CompactingTable
from skyledger.sources.layout import find_bulk_partitions
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import for_each_batch
from skyledger.telemetry import READING_COLUMNS

_NAME = "hourly_readings"


class HourlyReadings:
    """Deduplicates valid payloads regardless of lateness, keeping the lineage of the first occurrence.

    Duplicates share an event time, so each batch is compared only with the hourly partitions it touches.
    """

    def __init__(self, warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE):
        self.table = CompactingTable(warehouse, _NAME, READING_COLUMNS, rows_per_file)
        self._checkpoint = warehouse.progress(_NAME)

    def start(
        self, bronze: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint, triggering every `interval` if one is given."""
        return for_each_batch(bronze, self._checkpoint, self.apply, interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        readings = stage(
            curation.readings_with_lineage(batch).withColumn(
                "event_hour", epoch_hour("event_ts")
            )
        )
        hours = distinct_values(readings, "event_hour")
        bulk_partitions = find_bulk_partitions(readings, "event_hour")
        self.table.append(
            batch_id, hours, partial(curation.unseen, readings), bulk_partitions
        )
