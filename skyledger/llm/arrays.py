"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)
_BATCH_CHARS = 2_500_000
_BATCH_TEXTS = 10_000


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the strings' concatenated bytes, and their start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_bytes_and_offsets`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_class_table(
    *predicates: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    """Map every code point to the 1-based index of the last predicate it matches, or 0 if none match."""
    code_points = np.r_[: _SURROGATES.start, _SURROGATES.stop : _CODE_POINTS].astype(
        "<u4"
    )
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = from_bytes_and_offsets(
        data, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    ).cast(pa.large_string())
    classes = np.zeros(_CODE_POINTS, np.uint8)
    for class_id, predicate in enumerate(predicates, 1):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            class_id
        )
    return classes


def iter_text_batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """Group whole texts into batches of a few megabytes, to amortise work while limiting memory use."""
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text)
        num_chars += len(text)
        if num_chars >= _BATCH_CHARS or len(batch) == _BATCH_TEXTS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch
