"""Helpers for starting and awaiting streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Table

# Spark matches this message to distinguish a stop from a failure. Its regex overflows on a full stack trace.
_INTERRUPTED_ERROR = "py4j.protocol.Py4JJavaError: An error occurred while calling Spark: java.lang.InterruptedException"


def _writer(
    stream: DataFrame, checkpoint: str, interval: timedelta | None = None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers every `interval`, or uses `availableNow` if none is given."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its ID."""
    query = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope():
                handler(batch, batch_id)
        except Exception:
            if query is None or query.isActive:
                raise
            raise InterruptedError(_INTERRUPTED_ERROR) from None

    query = _writer(stream, checkpoint, interval).foreachBatch(process_batch).start()
    return query


def await_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to terminate and raise any failure. The query is stopped even if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


class LiveTable(ABC):
    """Base class for tables updated incrementally from a stream of bronze rows.

    These tables never drop late rows, so a watermark could never evict their state. State is kept in
    partitioned tables instead of Spark's state store, and each batch reads only the partitions it touches.
    """

    table: Table

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark may replay the last batch after a restart."""

    def read(self) -> DataFrame:
        return self.table.read().drop(*self.table.partition_by)

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint, triggering every `interval` if one is given."""
        return for_each_batch(
            stream, self.table.warehouse.progress(self.table.name), self.apply, interval
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the table."""
        await_query(self.start(stream))
        return self.read()
