"""Exactly-once appends to partitioned Parquet tables."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import partition_pruning_filter
from skyledger.sources import files
from skyledger.sources.dataset import stream_folder
from skyledger.sources.scratch import stage
from skyledger.sources.warehouse import Table, Warehouse

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Streams match only Spark's default file names, so they skip the prefixed files that a trim has rewritten.
_APPENDED_FILES, _KEPT_PREFIX = "part-*", "kept-"


class BatchCommitLog:
    """A table's commit log, with one small JSON entry per batch. Batch IDs are contiguous and start at 0."""

    def __init__(self, warehouse: Warehouse, table_name: str):
        self._spark = warehouse.spark
        self.folder = warehouse.progress(f"{table_name}_batches")

    def count(self) -> int:
        return files.count_numbered_files(self._spark, self.folder)

    def read(self, batch_id: int) -> dict | None:
        path = f"{self.folder}/{batch_id}"
        return (
            json.loads(files.read_text(self._spark, path))
            if files.exists(self._spark, path)
            else None
        )

    def write(self, batch_id: int, commit: dict) -> None:
        files.write_text(self._spark, f"{self.folder}/{batch_id}", json.dumps(commit))


@dataclass
class AppendTable(Table):
    """A table with a single partition column that is appended to in batches.

    Each batch is staged, recorded in the commit log, and only then moved into the table. As a result, partitioning is
    independent of batch boundaries, a retried batch just completes its pending moves, and a stream can read the
    table during writes.
    """

    # Every N batches, compact small files by fully rewriting the partitions that the batch appends to.
    # Leave unset for tables used as streaming sources, since a stream would treat the rewritten files as new data.
    merge_every: int | None = None

    @property
    def notes(self) -> BatchCommitLog:
        return BatchCommitLog(self.warehouse, self.name)

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        before_publish: Callable[[], None] = lambda: None,
        bulk: Sequence = (),
        **metadata,
    ) -> None:
        """Append a batch idempotently and store `metadata` in its commit log entry. For `bulk`, see `arranged`."""
        staging = None
        if (commit := self.notes.read(batch_id)) is None:
            staging = files.OwnFolder(self.spark, self.notes.folder, "draft")
            if should_compact := bool(
                self.merge_every and (batch_id + 1) % self.merge_every == 0
            ):
                df = stage(df.select(*self.schema.names))
                df = df.unionByName(
                    self.read().where(
                        partition_pruning_filter(df, self.partition_by[0])
                    )
                )
            writer = self.arranged(df, bulk).write.partitionBy(*self.partition_by)
            writer.mode("append").parquet(staging.path, compression=self.compression)
            values = [
                name.partition("=")[2]
                for name in files.list_children(self.spark, staging.path)
                if "=" in name
            ]
            commit = {
                "draft": staging.path,
                "partitions": values,
                "merges": should_compact,
                **metadata,
            }
            self.notes.write(batch_id, commit)
        before_publish()
        self._show(commit)
        if staging:
            staging.remove()

    def next_batch(self) -> int:
        """Finish publishing the last batch if it was interrupted, and return the next batch ID."""
        if batch_count := self.notes.count():
            self._show(self.notes.read(batch_count - 1))
        return batch_count

    def read_touched(self, batch_id: int) -> DataFrame:
        """Read all rows in the partitions that a batch appended to."""
        (column,) = self.partition_by
        values = [
            F.lit(v).try_cast(self.schema[column].dataType)
            for v in self.notes.read(batch_id)["partitions"]
        ]
        return self.read().where(F.col(column).isin(values))

    def read_folders(self, partition_values: Sequence[object]) -> DataFrame:
        """Read partitions by path, bypassing the catalog because its entry is replaced whenever a column is added."""
        folders = [
            folder
            for folder in map(self._folder_of, partition_values)
            if files.exists(self.spark, folder)
        ]
        return self.spark.read.schema(self._file_schema).parquet(*folders)

    def stream(self) -> DataFrame:
        """Read the appended rows as a stream, without the partition column."""
        return stream_folder(
            self.spark, self.folder, self._file_schema, _APPENDED_FILES
        )

    def trim_partition(
        self, trim_id: str, value: object, keep_condition: Column
    ) -> None:
        """Rewrite a partition with only the rows matching `keep_condition`, without streams reprocessing them.

        The retained rows are staged first, so calling this again with the same `trim_id` resumes an interrupted trim.
        """
        marker_dir = (
            f"{self.warehouse.progress(f'{self.name}_trims')}/{trim_id}/{value}"
        )
        staging = None
        if not files.exists(self.spark, f"{marker_dir}/saved"):
            staging = files.OwnFolder(self.spark, marker_dir, "rows")
            df = self.read_folders([value]).where(keep_condition)
            (
                df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            ).write.parquet(staging.path, "append")
            files.write_text(self.spark, f"{marker_dir}/saved", staging.path)
        if not files.exists(self.spark, f"{marker_dir}/cleared"):
            self.clear_partition(value)
            files.write_text(self.spark, f"{marker_dir}/cleared")
        staging_path = files.read_text(self.spark, f"{marker_dir}/saved")
        for name in files.list_children(self.spark, staging_path):
            if name.endswith(".parquet"):
                files.move(
                    self.spark,
                    f"{staging_path}/{name}",
                    f"{self._folder_of(value)}/{_KEPT_PREFIX}{name}",
                )
        self.add_partitions([value])
        if staging:
            staging.remove()

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    def _folder_of(self, value: object) -> str:
        return f"{self.folder}/{self.partition_by[0]}={value}"

    def _show(self, commit: dict) -> None:
        if commit["merges"]:
            if not files.exists(
                self.spark, published_marker := f"{commit['draft']}-shown"
            ):
                self.write(self.spark.read.schema(self.schema).parquet(commit["draft"]))
                files.write_text(self.spark, published_marker)
            return
        for value in commit["partitions"]:
            partition_dir = f"{self.partition_by[0]}={value}"
            files.move_into(
                self.spark,
                f"{commit['draft']}/{partition_dir}",
                f"{self.folder}/{partition_dir}",
            )
        self.add_partitions(
            [
                None if value == _NULL_PARTITION else value
                for value in commit["partitions"]
            ]
        )
