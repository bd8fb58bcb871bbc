"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import files

# Bronze rows expand to about 15 times their on-disk size in a task that groups or sorts them.
TASK_BYTES_SETTING = "spark.skyledger.taskBytes"
_TASK_BYTES = 8 * 2**20
_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    # AQE coalesces shuffle partitions up to this compressed size, which holds millions of narrow rows.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The braces turn the path into a glob, which allows it to match a single file."""
    schema = read_table(spark, data_dir, table_name).schema
    return spark.readStream.schema(schema).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table and tune the session's task sizing for it, preserving any size limits already set."""
    for setting, limit in _LIMITS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, limit)
    _scale_task_count(
        spark, files.stored_bytes(spark, f"{data_dir}/bronze_telemetry.parquet")
    )
    return read_table(spark, data_dir, "bronze_telemetry")


def _scale_task_count(spark: SparkSession, table_bytes: int) -> None:
    """Scale up the task count with table size. With a fixed count, the data per task would grow with the table."""
    task_count = -(
        -table_bytes // int(spark.conf.get(TASK_BYTES_SETTING, str(_TASK_BYTES)))
    )
    defaults = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
        # Use a partition count rather than a size, so it also suits narrower derived tables with the same row count.
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    for setting, default in defaults.items():
        if task_count > int(spark.conf.get(setting, None) or default):
            spark.conf.set(setting, str(task_count))


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "bronze_telemetry")


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*"
) -> DataFrame:
    """Stream the Parquet files matching `file_glob` from a folder, recursively. Missing columns are read as null."""
    return spark.readStream.schema(schema).parquet(
        folder, pathGlobFilter=file_glob, recursiveFileLookup=True
    )
