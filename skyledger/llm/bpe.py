"""Exact BPE encoding and decoding of whole texts, using the prefix dynamic programming algorithm in `merges`.

Rows are processed independently, so there is no shuffle, and only the input column is sent to Python.
Duplicate rows are preserved, empty input gives empty output, and an output column replaces any input
column of the same name.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import to_bytes_and_offsets, iter_text_batches
from skyledger.llm.frames import map_values, quoted_col, clean_text_col, expand_struct
from skyledger.llm.merges import PrefixSolver
from skyledger.llm.tokenizer import PreTokenizedBatch, Tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add an array of token ids. Null or empty text gives an empty array; special tokens map to their own ids."""
    return docs.withColumn(
        output_col,
        map_values(
            clean_text_col(text_col), partial(_encode_texts, tokenizer), "array<int>"
        ),
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the text decoded from each token id array, keeping special tokens and rendering word ends as spaces.

    A null array gives null. Null and unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """
    token_bytes = tokenizer.token_bytes

    def decode_arrays(arrays: Iterator[list | None]) -> Iterator[str | None]:
        for array in arrays:
            ids = np.array(array or [], float)
            valid_ids = ids[(ids >= 0) & (ids < len(token_bytes))].astype(np.int32)
            yield None if array is None else _decode_ids(token_bytes, valid_ids)

    return df.withColumn(
        output_col, map_values(quoted_col(ids_col), decode_arrays, "string")
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`. Null text is treated as empty.

    The ids are packed as little-endian 32-bit integers, so training code can memory-map them directly.
    """

    def round_trip(texts: Iterator[str]) -> Iterator[tuple]:
        for ids in _encode_texts(tokenizer, texts):
            yield len(ids), ids.astype("<u4").tobytes(), _decode_ids(
                tokenizer.token_bytes, ids
            )

    return expand_struct(
        docs,
        map_values(
            clean_text_col(text_col),
            round_trip,
            "n_tokens long, packed_ids binary, decoded string",
        ),
    )


def _encode_texts(tokenizer: Tokenizer, texts: Iterator[str]) -> Iterator[np.ndarray]:
    solver = PrefixSolver(tokenizer.merges)
    for batch in iter_text_batches(texts):
        # Each list alternates between plain text segments and special tokens.
        split_texts = [tokenizer.special_pattern.split(text) for text in batch]
        segments = [
            tokenizer.normalise(segment)
            for parts in split_texts
            for segment in parts[::2]
        ]
        encoded_segments = iter(
            _encode_pieces(solver, PreTokenizedBatch(tokenizer, segments))
        )
        for parts in split_texts:
            ids = [next(encoded_segments)]
            for special_token in parts[1::2]:
                ids += [[tokenizer.special_ids[special_token]], next(encoded_segments)]
            yield np.concatenate(ids, dtype=np.int32)


def _encode_pieces(solver: PrefixSolver, batch: PreTokenizedBatch) -> list[np.ndarray]:
    ids_by_piece = solver.encode(batch.distinct).take(batch.places[batch.counted])
    segment_offsets = np.searchsorted(batch.offsets[:-1][batch.counted], batch.bounds)
    ids = ids_by_piece.values.to_numpy()
    return [
        ids[start:end]
        for start, end in pairwise(ids_by_piece.offsets.to_numpy()[segment_offsets])
    ]


def _decode_ids(token_bytes: pa.Array, ids: np.ndarray) -> str:
    data, _ = to_bytes_and_offsets(token_bytes.take(ids))
    return data.tobytes().decode(errors="replace")
