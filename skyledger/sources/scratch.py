"""Stage intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import OwnFolder

_scope: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def _create_owned_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder(spark, _shared_folder(spark), f"skyledger-{label}")
    folder.remove_at_exit()
    _scope.get([]).append(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    return _create_owned_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so that they do not accumulate in a long-running application."""
    folders: list[OwnFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back, truncating its lineage.

    Uses Parquet rather than `checkpoint()` because it is far smaller and allows column pruning on later reads.
    """
    return _stored(df, scratch_folder(df.sparkSession, "stage"))


def stage_compressed(df: DataFrame) -> DataFrame:
    """Like `stage`, but with zstd, for per-reading tables that are large enough to justify the slower codec."""
    return _stored(df, scratch_folder(df.sparkSession, "stage"), "zstd")


class IterationStager:
    """Stages each result of an iterative computation and keeps only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: OwnFolder | None = None

    def stage(self, build_df: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize the result of `build_df`, then delete its intermediate scratch data and the previous result."""
        folder = _create_owned_folder(self._spark, "relay")
        with scratch_scope():
            staged_df = _stored(build_df(*args), folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df


def _stored(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(f"{folder}/rows", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
