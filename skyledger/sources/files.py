"""Helpers for folder listings and small metadata files on any Hadoop-compatible file system."""

import copy
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names in a folder in arbitrary order, excluding dotfiles. A missing folder is treated as empty."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith("."))


def is_empty(spark: SparkSession, folder: str) -> bool:
    return next(list_children(spark, folder), None) is None


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def count_numbered_files(spark: SparkSession, folder: str) -> int:
    """Count the files named 0, 1, 2 and so on, using exponential search instead of listing the folder."""
    upper_bound = 0
    while exists(spark, f"{folder}/{upper_bound}"):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2,
        key=lambda i: not exists(spark, f"{folder}/{i}"),
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


class OwnFolder:
    """A uniquely named folder created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._file_system, self._location = _resolve_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self.path = self._location.toString()

    def move_out(self, name: str, target: str) -> "OwnFolder":
        """Move a subfolder to `target`, which must not exist, and return an `OwnFolder` for the new location."""
        if exists(self._spark, target):
            raise FileExistsError(target)
        move(self._spark, f"{self.path}/{name}", target)
        moved = copy.copy(self)
        moved._location, moved.path = _resolve_path(self._spark, target)[1], target
        return moved

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = _resolve_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move any files remaining in `source` into the `target` folder, which need not exist."""
    if exists(spark, source) and not exists(spark, target):
        move(spark, source, target)
    for name in list_children(spark, source):
        move(spark, f"{source}/{name}", f"{target}/{name}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file atomically, by renaming a temporary file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
