"""Exact token counts for every prefix of a text, supporting token budget queries without re-encoding.

Entry `i` of a text's prefix table is the token count of `text[:i]` encoded on its own. This differs from the
number of the full text's tokens that end by `i`: a truncated word merges differently, so the table is not
monotonic. A position between a letter and accents that the tokenizer composes with it is treated as after them.

Null text is treated as empty, duplicate rows are preserved, empty input produces empty output, and result
columns overwrite input columns of the same name. Texts of any length are processed in full, with no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    iter_text_batches,
)
from skyledger.llm.frames import map_values, clean_text_col, expand_struct
from skyledger.llm.merges import PrefixSolver
from skyledger.llm.tokenizer import PreTokenizedBatch, Tokenizer


def prefix_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    output_col: str = "prefix_tokens",
) -> DataFrame:
    """Add each text's prefix table as an array, to store and query with `find_longest_prefix` for any budget."""
    return docs.withColumn(
        output_col,
        map_values(
            clean_text_col(text), partial(_iter_prefix_tables, tokenizer), "array<int>"
        ),
    )


def find_longest_prefix(table: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix within a token budget; null for a null or negative budget."""
    return F.array_max(
        F.transform(
            table,
            lambda token_count, char_count: F.when(token_count <= budget, char_count),
        )
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, budget: int, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, and the `fitting_chars` and `fitting_tokens` of the longest prefix within the budget.

    Use `left(text, fitting_chars)` to get the truncated text.
    """
    if budget < 0:
        raise ValueError("the budget may not be negative")

    def compute_counts(texts: Iterator[str]) -> Iterator[tuple]:
        for table in _iter_prefix_tables(tokenizer, texts):
            prefix_length = np.flatnonzero(table <= budget)[-1]
            yield table[-1], prefix_length, table[prefix_length]

    schema = "n_tokens long, fitting_chars long, fitting_tokens long"
    return expand_struct(docs, map_values(clean_text_col(text), compute_counts, schema))


def _iter_prefix_tables(
    tokenizer: Tokenizer, texts: Iterator[str]
) -> Iterator[np.ndarray]:
    solver = PrefixSolver(tokenizer.merges)
    for batch in iter_text_batches(texts):
        split_texts = (tokenizer.special_pattern.split(text) for text in batch)
        pairs_by_text = [
            list(zip_longest(parts[::2], parts[1::2], fillvalue=""))
            for parts in split_texts
        ]
        # A special token is encoded as plain text until the prefix includes its last character.
        segments = [
            plain + special[:-1] for pairs in pairs_by_text for plain, special in pairs
        ]
        normalised_tables = _build_normalised_prefix_tables(
            solver,
            PreTokenizedBatch(tokenizer, list(map(tokenizer.normalise, segments))),
        )
        segment_tables = map(
            partial(_map_to_original_positions, tokenizer), segments, normalised_tables
        )
        for pairs in pairs_by_text:
            parts, token_offset = [], 0
            for (plain, _), table in zip(pairs, segment_tables, strict=False):
                parts.append(token_offset + table)
                token_offset += table[len(plain)] + 1
            yield np.concatenate(parts, dtype=np.int32)


def _build_normalised_prefix_tables(
    solver: PrefixSolver, batch: PreTokenizedBatch
) -> list[np.ndarray]:
    """Build prefix tables for normalised texts without special tokens by summing per-byte token count deltas."""
    _, offsets = to_bytes_and_offsets(batch.distinct)
    counts = solver.prefix_counts(batch.distinct)
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    is_counted = np.empty(len(batch.distinct), bool)
    is_counted[batch.places] = batch.counted
    pretoken_deltas = pa.LargeListArray.from_arrays(
        offsets, deltas * np.repeat(is_counted, np.diff(offsets))
    )
    cumulative = np.zeros(len(batch.data) + 1, np.int32)
    np.cumsum(
        pretoken_deltas.take(batch.places).values.to_numpy(),
        out=cumulative[1:],
        dtype=np.int32,
    )

    # Truncation changes pre-tokenization in two cases: a partial contraction splits in two, and split whitespace rejoins.
    for contraction, starts in batch.contractions.items():
        if len(contraction) > 2:
            cumulative[starts + 2] = cumulative[starts] + 2
    if len(batch.parted_spaces):
        starts, ends = batch.parted_spaces.T
        whitespace_runs = from_bytes_and_offsets(
            batch.data, batch.parted_spaces.ravel()
        )[::2]
        cumulative[ends] = (
            cumulative[starts]
            + solver.prefix_counts(whitespace_runs)[np.cumsum(ends - starts) - 1]
        )
    spans = (slice(start, end + 1) for start, end in pairwise(batch.bounds))
    return [
        cumulative[span][batch.starts_character[span]] - cumulative[span.start]
        for span in spans
    ]


def _map_to_original_positions(
    tokenizer: Tokenizer, text: str, table: np.ndarray
) -> np.ndarray:
    """Reindex a normalised text's prefix table by character position in the original text."""

    def is_composed(part: str) -> bool:
        return not tokenizer.composes or unicodedata.is_normalized("NFC", part)

    if len(table) == len(text) + 1 and is_composed(text):
        return table
    end_offsets = [0]
    for grapheme in regex.findall(r"\X", text):
        for unit in grapheme if is_composed(grapheme) else [grapheme]:
            end_offsets += [end_offsets[-1] + len(tokenizer.normalise(unit))] * len(
                unit
            )
    return table.take(end_offsets, mode="clip")
