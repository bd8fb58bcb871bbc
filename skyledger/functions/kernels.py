"""The only Python code that runs on executors: operations with no built-in Spark expression.

Spark partitions and sorts the rows. These functions receive either a stream of Arrow batches
or a single group whose size the caller has checked.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Differences this small are floating-point noise and count as ties.
TIE_TOLERANCE = 1e-9


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group sorted (file_path, content) rows into (path, chunks) pairs. A chunk spans at most one batch."""

    def iter_chunks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_path"])
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            lines = pa.ListArray.from_arrays(
                offsets, batch["content"].cast(pa.binary())
            )
            yield from zip(
                runs.values.to_pylist(),
                pc.binary_join(lines, b"").to_pylist(),
                strict=True,
            )

    for path, group in groupby(iter_chunks(), itemgetter(0)):
        yield path, map(itemgetter(1), group)


def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each file's SHA-256 incrementally, without loading the whole file into memory."""
    for path, chunks in _iter_file_chunks(batches):
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk)
        yield pa.record_batch(
            {"file_path": [path], "content_sha256": [digest.hexdigest()]}
        )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop directory URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_files(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path, then rename it, so a failed task leaves no partial output.

    Existing files are never overwritten. A file of the expected size is treated as the output of an
    earlier task attempt and skipped; any other size raises `FileExistsError`.
    """
    filesystem, base_dir = resolve_filesystem(folder_uri)
    for path, chunks in _iter_file_chunks(batches):
        target_path = posixpath.join(base_dir, path)
        target_info = filesystem.get_file_info(target_path)
        if target_info.type != fs.FileType.NotFound:
            if target_info.size != sum(map(len, chunks)):
                raise FileExistsError(target_path)
            continue
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
        )
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, target_path)
        yield pa.record_batch({"file_path": [path]})


def clip_outliers(histogram: pa.Table, deviations: float) -> pa.Table:
    """Sigma-clip one satellite's (battery_voltage, readings) histogram until convergence."""
    voltages = histogram["battery_voltage"].to_numpy()
    counts = histogram["readings"].to_numpy()
    iterations = 0
    while True:
        mean = np.average(voltages, weights=counts)
        variance = np.dot(counts, (voltages - mean) ** 2) / max(counts.sum() - 1, 1)
        is_inlier = (
            np.abs(voltages - mean) <= deviations * np.sqrt(variance) + TIE_TOLERANCE
        )
        if is_inlier.all():
            break
        voltages = voltages[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1
    return pa.table(
        {
            "satellite_id": histogram["satellite_id"][:1],
            "kept": [counts.sum()],
            "rounds": pa.array([iterations], pa.int32()),
            "baseline_voltage": [mean],
            "low_voltage": [voltages.min()],
            "high_voltage": [voltages.max()],
        }
    )


def split_levels(points: pa.Table, min_points: int, min_gain: float) -> pa.Table:
    """Split one range of a satellite's (minute, voltage) series at change points using binary segmentation."""
    points = points.sort_by("minute")
    voltages = points["voltage"].to_numpy()
    pending, segments = [(0, len(voltages))], []
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        cusum = np.cumsum(voltages[start:end] - voltages[start:end].mean())[
            left_sizes - 1
        ]
        gains = cusum**2 * size / (left_sizes * (size - left_sizes))
        if gains.size and gains.max() > min_gain + TIE_TOLERANCE:
            change_point = (
                start + left_sizes[np.argmax(gains >= gains.max() - TIE_TOLERANCE)]
            )
            pending += [(start, change_point), (change_point, end)]
        else:
            segments.append((start, end))
    starts, ends = np.array(segments).T
    return pa.table(
        {
            "satellite_id": points["satellite_id"].take(starts),
            "first_minute": points["minute"].take(starts),
            "last_minute": points["minute"].take(ends - 1),
            "points": ends - starts,
            "mean_voltage": [voltages[start:end].mean() for start, end in segments],
        }
    )
