"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least `t` are within squared distance `2 - 2t`. After rotating them and
splitting the coordinates into blocks, at least one block must be within its proportional share of that bound.
Each block is therefore range-joined separately on a grid, and all candidates are verified in double precision.

A candidate pair is assigned to the first block that matches it, and to the grid cell containing its midpoint in
that block. It is therefore counted by exactly one task, which emits link counts and a spanning forest instead of
pairs. Rotated coordinates are quantised to integers so that all tasks agree on the assignment; the distance
bound allows for the rounding error.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import quoted_col
from skyledger.llm.vectors import as_matrix, valid_vector_or_null
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import stage

# Norm of a rotated vector, small enough for squared distances to be exact in single precision.
_QUANTISATION_SCALE = 1900
_ROTATIONS = 2
_CELL_WIDTH_IN_RADII = 4
# Bits per axis in a cell id. Ids wrap around, so distant cells can share a task without affecting the result.
_CELL_BITS = 7
_FEWEST_AXES, _MOST_AXES = 2, 8
# Number of rows and columns of the distance matrix held in memory at once.
_PATCH_ROWS, _PATCH_COLUMNS = 192, 1_024
_CELL_KEYS = ["dimensions", "block", "cell"]
# Left vector indices, right vector indices, and a boolean mask selecting pairs of them.
_CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _GridConfig:
    """Defines the rotation, the coordinate blocks, and the grid on the first `axes` coordinates of each block."""

    threshold: float
    block_dimensions: int
    axes: int

    @staticmethod
    def rotated(vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors.

        Random sign flips and Walsh-Hadamard transforms use plain additions, so results are bit-identical
        across machines.
        """
        size = _next_power_of_two(vectors.shape[1])
        points = np.zeros((size, len(vectors)))
        points[: vectors.shape[1]] = vectors.T / np.sqrt(
            np.square(vectors).cumsum(axis=1)[:, -1]
        )
        for signs in np.random.default_rng(size).choice([-1, 1], (_ROTATIONS, size, 1)):
            points *= signs / math.sqrt(size)
            for level in range(size.bit_length() - 1):
                upper, lower = points.reshape(2**level, 2, -1).swapaxes(0, 1)
                upper[:], lower[:] = upper + lower, upper - lower
        return np.rint(points * _QUANTISATION_SCALE).T.astype(np.float32, order="C")

    def blocks(self, dimensions: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and its share of the squared-distance bound."""
        size = _next_power_of_two(dimensions)
        radius = (
            _QUANTISATION_SCALE * math.sqrt(2 - 2 * self.threshold)
            + math.sqrt(size)
            + 1
        )
        num_blocks = math.ceil(size / self.block_dimensions)
        bounds = pairwise(size * block // num_blocks for block in range(num_blocks + 1))
        return [
            (slice(start, end), math.ceil(radius**2 * (end - start) / size))
            for start, end in bounds
        ]

    def inside(
        self, cell: int, points: np.ndarray, max_sq_distance: int
    ) -> tuple[np.ndarray, int]:
        """Return the grid coordinates of nearby points relative to the cell's lower corner, and the cell width."""
        width = self._cell_width(max_sq_distance)
        grid_coords = points[:, : self.axes]
        corner = width * (
            (cell >> (_CELL_BITS * np.arange(grid_coords.shape[1]))) % 2**_CELL_BITS
        )
        return ((grid_coords - corner + width) % (width << _CELL_BITS) - width).astype(
            np.float32
        ), width

    def cells_near(
        self, points: np.ndarray, max_sq_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (rows, cells) for every cell that could contain the midpoint of a point and one of its matches."""
        width = self._cell_width(max_sq_distance)
        base_cells, offsets = np.divmod(points[:, : self.axes], width)
        crossings = np.array(list(product((0, 1), repeat=base_cells.shape[1])))
        rows, crossing_idx = np.nonzero(
            4 * np.minimum(offsets, width - offsets) ** 2 @ crossings.T
            <= max_sq_distance
        )
        cells = (
            base_cells[rows].astype(np.int64)
            + np.where(2 * offsets < width, -1, 1)[rows] * crossings[crossing_idx]
        )
        return rows, (cells % 2**_CELL_BITS) @ (
            1 << (_CELL_BITS * np.arange(base_cells.shape[1]))
        )

    @staticmethod
    def _cell_width(max_sq_distance: int) -> int:
        return math.ceil(_CELL_WIDTH_IN_RADII * math.sqrt(max_sq_distance))


def _next_power_of_two(dimensions: int) -> int:
    return 1 << (dimensions - 1).bit_length()


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    block_dimensions: int = 8,
    tile_rows: int = 32_768,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row, with `vec_id`, `n_links`, `component_id` (the component's minimum id) and `kept`.

    Two vectors are linked if their cosine similarity is at least `threshold`. Null vectors, zero vectors and
    vectors with a null or non-finite element have no links, and vectors of different dimensions are never linked.
    Identical vectors, including duplicate rows, link to each other and are deduplicated before the join.
    A row with a null id can have links but is never kept.

    `tile_rows` roughly caps the number of vectors on each side of a task's join. It does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors = df.select(
        quoted_col(id_col).alias("vec_id"),
        valid_vector_or_null(df, embedding_col).alias("vector"),
    )
    by_vector = vectors.dropna(subset="vector").groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    distinct_vectors = stage(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    target_cells = 4 * max(distinct_vectors.count(), 1) / tile_rows
    num_axes = min(max(math.ceil(math.log2(target_cells)), _FEWEST_AXES), _MOST_AXES)
    geometry = _GridConfig(threshold, block_dimensions, num_axes)
    tiles = _assign_tiles(
        distinct_vectors.select("node", "copies", "vector"), geometry, tile_rows
    ).groupBy(*_CELL_KEYS, "low", "high")
    linked_nodes = stage(
        tiles.applyInArrow(
            lambda tile: _join_tile(geometry, tile), "node long, links long, root long"
        )
    )

    roots = connected_components(linked_nodes.select("node", "root"))
    degrees = linked_nodes.groupBy("node").agg(F.sum("links").alias("links"))
    summary = distinct_vectors.join(degrees, "node", "left").join(roots, "node", "left")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    summary = summary.select(
        "vector", "first", n_links, F.coalesce("root", "node").alias("root")
    )
    summary = stage(summary.where(F.col("n_links") > 0))
    component_ids = stage(
        summary.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    result = lookup_join(
        vectors, lookup_join(summary, component_ids, ["root"]), ["vector"], "left"
    )
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _assign_tiles(
    distinct_vectors: DataFrame, geometry: _GridConfig, tile_rows: int
) -> DataFrame:
    """Replicate each vector to its cells. Skewed cells are salted into slices, with one tile per pair of slices."""
    schema = (
        f"{distinct_vectors.schema.toDDL()}, dimensions long, block long, cell long"
    )
    postings = distinct_vectors.mapInArrow(
        partial(_generate_postings, geometry), schema
    )
    slice_counts = postings.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    joined = lookup_join(
        postings, stage(slice_counts.where(F.col("slices") > 1)), _CELL_KEYS, "left"
    ).fillna(1, "slices")
    return (
        joined.withColumn("own", F.pmod(F.xxhash64("node"), "slices"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
        )
        .drop("slices", "partner")
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless and avoids overflow or underflow when squaring."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _generate_postings(
    geometry: _GridConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimensions in lengths.unique().to_pylist():
            sub_batch = batch.filter(pc.equal(lengths, dimensions))
            points = geometry.rotated(_rescale_vectors(sub_batch["vector"]))
            for block, (coords, max_sq_distance) in enumerate(
                geometry.blocks(dimensions)
            ):
                rows, cells = geometry.cells_near(points[:, coords], max_sq_distance)
                keys = (
                    np.full_like(cells, dimensions),
                    np.full_like(cells, block),
                    cells,
                )
                yield pa.record_batch(
                    [*sub_batch.take(rows).columns, *keys],
                    [*sub_batch.schema.names, *_CELL_KEYS],
                )


def _join_tile(geometry: _GridConfig, tile: pa.Table) -> pa.Table:
    """Run the similarity join on one tile, returning each linked node's link count and spanning tree root."""
    dimensions, block, cell, low, high = (
        tile[name][0].as_py() for name in (*_CELL_KEYS, "low", "high")
    )
    nodes, copies, slice_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "own")
    )
    vectors = _rescale_vectors(tile["vector"].combine_chunks())
    sq_norms = np.square(vectors).sum(axis=1)
    rotated = geometry.rotated(vectors)
    *prior_subspaces, current_subspace = (
        _Subspace(rotated[:, coords], max_sq_distance)
        for coords, max_sq_distance in geometry.blocks(dimensions)[: block + 1]
    )
    cell_coords, width = geometry.inside(
        cell, current_subspace.points, current_subspace.budget
    )

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= geometry.threshold
        )

    def has_midpoint_in_cell(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        doubled_midpoints = (
            np.add.outer(axis[left], axis[right]) for axis in cell_coords.T
        )
        return np.logical_and.reduce(
            [(doubled >= 0) & (doubled < 2 * width) for doubled in doubled_midpoints]
        )

    # Check cosine similarity first, because it rejects most candidates.
    predicates = [
        meets_threshold,
        *(subspace.misses for subspace in prior_subspaces),
        has_midpoint_in_cell,
    ]
    link_counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for candidates in current_subspace.range_join(
        np.flatnonzero(slice_ids == low), np.flatnonzero(slice_ids == high)
    ):
        left, right, is_linked = _filter_candidate_pairs(*candidates, predicates)
        link_counts[left] += is_linked @ copies[right].astype(float)
        link_counts[right] += copies[left].astype(float) @ is_linked
        rows, columns = np.nonzero(
            is_linked & np.not_equal.outer(roots[left], roots[right])
        )
        roots = _union_components(roots, left[rows], right[columns])
    return pa.table(
        {"node": nodes, "links": link_counts.astype(np.int64), "root": nodes[roots]}
    ).filter(link_counts > 0)


class _Subspace:
    """One coordinate block of a tile's rotated vectors, with its squared-distance bound (`budget`)."""

    def __init__(self, points: np.ndarray, max_sq_distance: int):
        self.points, self.budget = points, max_sq_distance
        sq_norms = np.square(points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        # Augment the points so that the dot product of a row and a column is their squared distance.
        self._as_rows = np.column_stack([-2 * points, sq_norms, ones])
        self._as_columns = np.column_stack([points, ones, sq_norms])

    def misses(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._as_rows[left] @ self._as_columns[right].T > self.budget

    def range_join(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield the (left, right) pairs within the distance bound, using a sweep along the last axis."""
        is_self_join = np.array_equal(left, right)
        radius = math.isqrt(self.budget)
        left, right = (
            side[np.argsort(self.points[side, -1], kind="stable")]
            for side in (left, right)
        )
        rows = self._as_rows[left]
        columns = self._as_columns[right].T.copy()
        sweep_coords = self.points[right, -1]
        for row_start in range(0, len(left), _PATCH_ROWS):
            row_slice = slice(row_start, row_start + _PATCH_ROWS)
            start = (
                row_start
                if is_self_join
                else np.searchsorted(
                    sweep_coords, self.points[left[row_start], -1] - radius
                )
            )
            end = np.searchsorted(
                sweep_coords, self.points[left[row_slice][-1], -1] + radius, "right"
            )
            for col_start in range(start, end, _PATCH_COLUMNS):
                col_slice = slice(col_start, min(col_start + _PATCH_COLUMNS, end))
                mask = rows[row_slice] @ columns[:, col_slice] <= self.budget
                yield left[row_slice], right[col_slice], (
                    np.triu(mask, 1)
                    if is_self_join and col_start == row_start
                    else mask
                )


def _filter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray, predicates: list[Callable]
) -> _CandidatePairs:
    """Keep the pairs that satisfy every predicate, pruning rows and columns with no pairs before each one."""
    for predicate in predicates:
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        if not (rows.all() and columns.all()):
            left = left[rows]
            right = right[columns]
            mask = mask[rows].compress(columns, axis=1)
        if not mask.size:
            break
        mask = mask & predicate(left, right)
    return left, right, mask


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's components using union-find with path compression, and return every node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
