"""Replay recorded traffic into a folder, one delivery at a time, for a streaming job to consume."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyarrow import ArrowException
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import kernels
from skyledger.functions.times import period_number
from skyledger.operators.joins import lookup_join
from skyledger.sources import files
from skyledger.sources.landing import land_atomically
from skyledger.sources.scratch import scratch_folder, stage

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LINES_PER_TASK = 250_000


@dataclass
class ReplayClock:
    """A manually advanced clock that returns the time it was last set to."""

    now: datetime = _EPOCH

    def __call__(self) -> datetime:
        return self.now


def file_contents(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Encode recorded lines as bytes, partitioned by file and sorted by line number.

    Writing or hashing a file is sequential, so one task streams each file without loading it all into memory.
    """
    content = F.concat("raw_line", F.lit("\n")).cast("binary").alias("content")
    partitioned_df = (
        lines.repartition(tasks, "file_path")
        if tasks
        else lines.repartition("file_path")
    )
    return partitioned_df.sortWithinPartitions("file_path", "line_no").select(
        "file_path", content
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Reconstruct the original files from (file_path, line_no, raw_line) rows.

    Spark cannot control output file names, so tasks write through PyArrow when it can access the folder.
    """
    _restore(
        lines.withColumn("file_path", _validate_relative_path(F.col("file_path"))),
        folder,
    )


def _validate_relative_path(path: Column) -> Column:
    is_path_traversal = path.startswith("/") | F.concat(
        F.lit("/"), path, F.lit("/")
    ).contains("/../")
    path_error = F.raise_error(
        F.concat(path, F.lit(" points outside the target folder"))
    )
    return F.when(is_path_traversal, path_error).otherwise(path)


def _restore(lines: DataFrame, folder: str, tasks: int | None = None) -> None:
    spark = lines.sparkSession
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, folder)
    if _arrow_reaches(folder):
        written_df = file_contents(lines, tasks).mapInArrow(
            partial(kernels.write_files, folder), "file_path string"
        )
        written_df.write.format("noop").mode("append").save()
    else:
        _restore_by_renaming(lines, folder)


def _arrow_reaches(folder: str) -> bool:
    try:
        filesystem, path = kernels.resolve_filesystem(folder)
        return filesystem.get_file_info(path).type == FileType.Directory
    except (OSError, ArrowException):
        return False


def _restore_by_renaming(lines: DataFrame, folder: str) -> None:
    """Restore files on any Hadoop file system by writing part files with Spark and renaming them one by one."""
    spark = lines.sparkSession
    file_ids_df = stage(
        lines.select("file_path")
        .distinct()
        .withColumn("file_no", F.monotonically_increasing_id())
    )
    staging_folder = files.OwnFolder(spark, folder, ".drafts")
    try:
        partitioned_df = lookup_join(lines, file_ids_df, ["file_path"]).repartition(
            "file_no"
        )
        contents_df = partitioned_df.sortWithinPartitions("file_no", "line_no").select(
            "file_no", "raw_line"
        )
        contents_df.write.partitionBy("file_no").option("maxRecordsPerFile", 0).mode(
            "append"
        ).text(staging_folder.path)
        for file_path, file_no in file_ids_df.toLocalIterator():
            partition_path, target_path = (
                f"{staging_folder.path}/file_no={file_no}",
                f"{folder}/{file_path}",
            )
            if files.exists(spark, target_path):
                raise FileExistsError(target_path)
            files.move(
                spark,
                f"{partition_path}/{next(files.list_children(spark, partition_path))}",
                target_path,
            )
    finally:
        staging_folder.remove()


def land_files(lines: DataFrame, folder: str, period: timedelta) -> Iterator[datetime]:
    """Restore the files that started landing in each period, yielding the period's start time after each delivery."""
    for period_start, delivery_df in _file_deliveries(lines, period):
        restore_files(delivery_df, folder)
        yield period_start


def land_files_at_once(
    lines: DataFrame, folder: str, period: timedelta, clock: ReplayClock | None = None
) -> Iterator[datetime]:
    """Like `land_files`, but land each period's files atomically, with the clock set to the period's start.

    All files are restored to a staging folder in one pass, which avoids a copy of the lines partitioned by period.
    """
    spark = lines.sparkSession
    schedule_df = _build_delivery_schedule(lines, period)
    line_counts = dict(schedule_df.groupBy("delivery").agg(F.sum("lines")).collect())
    tasks = max(
        spark.sparkContext.defaultParallelism,
        -(-sum(line_counts.values()) // _LINES_PER_TASK),
    )
    scheduled_df = lookup_join(lines, schedule_df.drop("lines"), ["file_path"])
    path = F.concat_ws(
        "/",
        F.col("delivery").cast("string"),
        _validate_relative_path(F.col("file_path")),
    )
    staging_folder = scratch_folder(spark, "waiting")
    _restore(scheduled_df.withColumn("file_path", path), staging_folder, tasks)
    for index, delivery_id in enumerate(sorted(line_counts)):
        period_start = _EPOCH + delivery_id * period
        if clock:
            clock.now = period_start
        land_atomically(spark, f"{staging_folder}/{delivery_id}", folder, str(index))
        yield period_start


def _build_delivery_schedule(lines: DataFrame, period: timedelta) -> DataFrame:
    """Return a staged DataFrame with each file's delivery ID (`delivery`) and line count (`lines`)."""
    delivery_id = period_number(F.min("landed_at"), period).alias("delivery")
    return stage(
        lines.groupBy("file_path").agg(delivery_id, F.count("*").alias("lines"))
    )


def _file_deliveries(
    lines: DataFrame, period: timedelta
) -> Iterator[tuple[datetime, DataFrame]]:
    schedule_df = _build_delivery_schedule(lines, period).drop("lines")
    for delivery_id, partition_path in _deliveries(
        lookup_join(lines, schedule_df, ["file_path"])
    ):
        yield _EPOCH + delivery_id * period, lines.sparkSession.read.schema(
            lines.schema
        ).parquet(partition_path)


def deliver_rows(
    bronze: DataFrame, folder: str, period: timedelta
) -> Iterator[datetime]:
    """Add bronze rows to the folder by ingestion period, yielding the period's start time after each delivery."""
    scheduled_df = bronze.withColumn(
        "delivery", period_number("ingestion_timestamp", period)
    )
    for delivery_id, partition_path in _deliveries(scheduled_df):
        files.move(bronze.sparkSession, partition_path, f"{folder}/{delivery_id}")
        yield _EPOCH + delivery_id * period


def _deliveries(scheduled_df: DataFrame) -> list[tuple[int, str]]:
    """Partition rows by `delivery` in one pass and return sorted (delivery ID, partition path) pairs."""
    folder = f"{scratch_folder(scheduled_df.sparkSession, 'replay')}/deliveries"
    scheduled_df.write.partitionBy("delivery").parquet(folder)
    names = [
        name
        for name in files.list_children(scheduled_df.sparkSession, folder)
        if name.startswith("delivery=")
    ]
    return sorted(
        (int(name.removeprefix("delivery=")), f"{folder}/{name}") for name in names
    )
