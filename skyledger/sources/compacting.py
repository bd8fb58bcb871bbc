"""A table partitioned by event hour that supports small-file compaction during appends and reads.

Each hourly partition holds *segments*, each published by one atomic rename: `batches=7` holds the rows from batch 7,
and `batches=0-7` holds all rows up to that batch, compacted. Readers skip segments superseded by a compacted one, so
compaction needs no lock against appends and can be interrupted at any point without affecting query results.
"""

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import lookup_join
from skyledger.sources import files
from skyledger.sources.layout import packed
from skyledger.sources.scratch import scratch_scope, stage
from skyledger.sources.warehouse import Warehouse

ROWS_PER_FILE = 500_000


class Segment(NamedTuple):
    """A partition segment, ordered oldest first. A compacted segment supersedes all earlier ones in its hour."""

    hour: int
    last_batch: int
    is_merged: bool

    @property
    def path(self) -> str:
        return f"event_hour={self.hour}/batches={'0-' if self.is_merged else ''}{self.last_batch}"


class CompactingTable:
    """A table partitioned by `event_hour` and written in numbered batches. Use one writer and one compactor at a time.

    A compacted hour has at most `ceil(rows / rows_per_file)` files, and no file ever has more than
    `2 * rows_per_file` rows. The file system must support atomic folder renames.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns_ddl: str,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.folder}/{name}"
        self.schema = StructType.fromDDL(f"{columns_ddl}, event_hour int")
        self._rows_per_file = rows_per_file
        self._drafts = warehouse.progress(f"{name}_drafts")
        self._made: dict[Segment, files.OwnFolder] = {}
        # Held while a batch reads existing segments, so that none is deleted mid-read.
        self._in_use = threading.Lock()

    def read(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Read the given hours (all by default), with each row's `stored_file`. Other partitions are not listed."""
        return self._rows(
            [
                segment
                for hour in self._hours(hours)
                for segment in self._live_pieces(hour)
            ]
        )

    def append(
        self,
        batch: int,
        hours: Iterable[int],
        get_new_rows: Callable[[DataFrame], DataFrame],
        bulk: Sequence[int] = (),
    ) -> None:
        """Append the rows not yet stored for these hours, so a retried batch writes only what is still missing.

        `get_new_rows` takes the existing rows and returns those to add. The `bulk` hours are written without a shuffle.
        """
        with self._in_use:
            staging = self._write(
                packed(get_new_rows(self.read(hours)), "event_hour", bulk)
            )
            for hour in self._hours_in(staging.path):
                self._show(staging, Segment(hour, batch, is_merged=False))
            staging.remove()

    def compact(self, hours: Iterable[int] | None = None) -> list[int]:
        """Compact the hours that have more files than their row count requires, and return those hours.

        Compacted data is read back and validated against the original before it is published. Concurrent appends
        stay in their own segments. Superseded files remain until `release_replaced` is called.
        """
        live = {hour: self._live_pieces(hour) for hour in self._hours(hours)}
        candidates = {
            hour: segments
            for hour, segments in live.items()
            if self._may_be_scattered(segments)
        }
        if not candidates:
            return []
        with scratch_scope():
            target_file_count = F.ceil(F.col("rows") / self._rows_per_file)
            stats_df = _hourly_stats(
                self._rows(_flatten_segments(candidates))
            ).withColumn("slots", target_file_count)
            fragmented_df = stage(stats_df.where(F.col("files") > F.col("slots")))
            to_compact = {
                hour: live[hour]
                for (hour,) in sorted(fragmented_df.select("event_hour").collect())
            }
            if to_compact:
                self._merge(to_compact, fragmented_df)
        return sorted(to_compact)

    def release_replaced(self) -> None:
        """Delete superseded segments written by this instance. Call only after pre-compaction reads have finished."""
        with self._in_use:
            owned = set(self._made)
            live = {
                segment
                for hour in {segment.hour for segment in owned}
                for segment in self._live_pieces(hour)
            }
            for segment in owned - live:
                self._made.pop(segment).remove()

    def replaced_folders(self) -> list[str]:
        """List the superseded segments still on disk. Those from earlier runs are left for their owner to delete."""
        superseded = (
            set(self._pieces(hour)) - set(self._live_pieces(hour))
            for hour in self._hours(None)
        )
        return [
            f"{self.folder}/{segment.path}"
            for segments in superseded
            for segment in sorted(segments)
        ]

    def _merge(
        self, sources: Mapping[int, Sequence[Segment]], stats_df: DataFrame
    ) -> None:
        df = lookup_join(
            self._rows(_flatten_segments(sources)),
            stats_df.select("event_hour", "slots"),
            ["event_hour"],
        )
        bucket = F.pmod(F.xxhash64(*self.schema.names), "slots")
        staging = self._write(df.repartition("event_hour", bucket))
        try:
            validation_columns = ("event_hour", "rows", "checksum")
            new_stats_df = _hourly_stats(self._scan(staging.path, [staging.path]))
            if (
                not stats_df.select(*validation_columns)
                .exceptAll(new_stats_df.select(*validation_columns))
                .isEmpty()
            ):
                raise RuntimeError(
                    f"the merged rows differ from those stored in {self.folder}"
                )
            for hour, segments in sources.items():
                self._show(
                    staging, Segment(hour, segments[-1].last_batch, is_merged=True)
                )
        finally:
            staging.remove()

    def _write(self, df: DataFrame) -> files.OwnFolder:
        staging = files.OwnFolder(self.spark, self._drafts, "draft")
        writer = df.select(*self.schema.names).write.option(
            "maxRecordsPerFile", 2 * self._rows_per_file
        )
        writer.partitionBy("event_hour").mode("append").parquet(staging.path)
        return staging

    def _show(self, staging: files.OwnFolder, segment: Segment) -> None:
        self._made[segment] = staging.move_out(
            f"event_hour={segment.hour}", f"{self.folder}/{segment.path}"
        )

    def _may_be_scattered(self, segments: Sequence[Segment]) -> bool:
        """Check for possible fragmentation from file listings alone, to avoid counting rows in compacted hours."""
        if len(segments) != 1 or segments[0].is_merged:
            return len(segments) > 1
        return (
            len(
                list(
                    files.list_children(self.spark, f"{self.folder}/{segments[0].path}")
                )
            )
            > 1
        )

    def _hours(self, hours: Iterable[int] | None) -> list[int]:
        return self._hours_in(self.folder) if hours is None else sorted(set(hours))

    def _hours_in(self, folder: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_children(self.spark, folder)
            if "=" in name
        )

    def _pieces(self, hour: int) -> list[Segment]:
        spans = (
            name.partition("=")[2]
            for name in files.list_children(
                self.spark, f"{self.folder}/event_hour={hour}"
            )
        )
        return sorted(
            Segment(hour, int(span.rpartition("-")[2]), "-" in span) for span in spans
        )

    def _live_pieces(self, hour: int) -> list[Segment]:
        segments = self._pieces(hour)
        return segments[
            max(
                (index for index, segment in enumerate(segments) if segment.is_merged),
                default=0,
            ) :
        ]

    def _rows(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan(
            self.folder, [f"{self.folder}/{segment.path}" for segment in segments]
        )

    def _scan(self, base_path: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        df = (reader.option("basePath", base_path) if folders else reader).parquet(
            *folders
        )
        return df.select(
            *self.schema.names, F.col("_metadata.file_path").alias("stored_file")
        )


def _flatten_segments(
    segments_by_hour: Mapping[int, Sequence[Segment]],
) -> list[Segment]:
    return [segment for segments in segments_by_hour.values() for segment in segments]


def _hourly_stats(df: DataFrame) -> DataFrame:
    """Compute the file count, row count and an order-independent checksum for each hour."""
    row_hash = F.xxhash64(*df.drop("stored_file").columns).cast("decimal(19, 0)")
    per_file_df = df.groupBy("event_hour", "stored_file").agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("sum")
    )
    return per_file_df.groupBy("event_hour").agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("sum").alias("checksum"),
    )
