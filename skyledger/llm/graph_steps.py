"""Executor-side kernels for `neighbours`, applied to small groups of nodes that Spark has co-located."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import to_bytes_and_offsets

NODE_INDEX_DTYPE = np.dtype("<i4")
_OFFSET_DTYPE = np.dtype("<u2")
_SCORED_NODE_DTYPE = np.dtype([("number", NODE_INDEX_DTYPE), ("score", "<f8")])
_NO_LINK = -1
_PAGE_NODES = 128
_RESULT_ROWS = 128


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no key spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffered and buffered[-1]["key"][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_vector_groups(
    batch: pa.RecordBatch, precision: str
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and vector matrix for each key."""
    data, offsets = to_bytes_and_offsets(batch["packed"])
    for start, end in pairwise(
        [0, *pc.run_end_encode(batch["key"]).run_ends.to_pylist()]
    ):
        yield slice(start, end), data[offsets[start] : offsets[end]].view(
            precision
        ).reshape(end - start, -1)


def make_local_join(precision: str, num_candidates: int) -> Callable:
    """Build a local join that emits each node's nearest neighbours within its group as candidates.

    Pairs in which neither node is `fresh` have already been compared and are skipped.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches):
            nodes = batch["node"].to_numpy()
            is_old = ~batch["fresh"].to_numpy(zero_copy_only=False)
            neighbours = np.zeros((len(nodes), num_candidates), np.int64)
            scores = np.full((len(nodes), num_candidates), -np.inf)
            for rows, vectors in _iter_vector_groups(batch, precision):
                similarities = vectors.astype(float) @ vectors.astype(float).T
                similarities[np.ix_(is_old[rows], is_old[rows])] = -np.inf
                indices = np.arange(len(vectors))
                similarities[indices, indices] = -np.inf
                for rank in range(num_candidates):
                    nearest = similarities.argmax(axis=1)
                    neighbours[rows, rank], scores[rows, rank] = (
                        nodes[rows][nearest],
                        similarities[indices, nearest],
                    )
                    similarities[indices, nearest] = -np.inf
            is_valid = scores > -np.inf
            # Clear the low bits, which depend on summation order, so a pair gets the same score in every group.
            truncated = (scores[is_valid].view(np.int64) >> 32 << 32).view(float)
            yield pa.record_batch(
                {
                    "node": nodes[is_valid.nonzero()[0]],
                    "neighbour": neighbours[is_valid],
                    "score": truncated,
                }
            )

    return generate_candidates


def make_group_mapper(
    func: Callable[[Iterator[dict]], Iterator[dict]],
    keys: Sequence[str],
    schema: pa.Schema,
) -> Callable:
    """Build a mapper that streams consecutive rows with equal keys through `func`, without buffering whole groups."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            func(group) for _, group in groupby(rows, itemgetter(*keys))
        )
        while chunk := list(islice(results, _RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return apply


def paginate(most_links: int, nodes: Iterator[dict]) -> Iterator[dict]:
    """Pack a block's nodes into one row per page, which is much cheaper to shuffle and read than a row per node."""
    while page := list(islice(nodes, _PAGE_NODES)):
        links = np.full((len(page), most_links), _NO_LINK, NODE_INDEX_DTYPE)
        for index, node in enumerate(page):
            node_links = node["links"] or []
            links[index, : len(node_links)] = node_links
        vectors = b"".join(node["packed"] for node in page)
        yield page[0] | {
            "first": page[0]["number"],
            "vectors": vectors,
            "links": links.tobytes(),
        }


def follow(most_links: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield the neighbours of each search's frontier nodes in this block."""
    content, requests = _read_block(rows)
    links = np.frombuffer(content, NODE_INDEX_DTYPE).reshape(-1, most_links)
    for request_row in requests:
        neighbours = links[np.frombuffer(request_row["places"], _OFFSET_DTYPE)]
        yield {
            "key": request_row["key"],
            "numbers": neighbours[neighbours != _NO_LINK].tobytes(),
        }


def request(width: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield per-block scoring requests for the nodes a search has reached that are not already in its beam."""
    search, *responses = rows
    if responses:
        beam = np.frombuffer(search["beam"], _SCORED_NODE_DTYPE)
        candidates = np.sort(_concat_buffers(responses, "numbers", NODE_INDEX_DTYPE))
        distinct = candidates[np.diff(candidates, prepend=_NO_LINK) > 0]
        min_score = beam["score"][-1] if len(beam) == width else -np.inf
        for block_request in _by_block(
            np.setdiff1d(distinct, beam["number"], assume_unique=True),
            search["block_nodes"],
        ):
            yield search | block_request | {"floor": min_score}


def score(precision: str, width: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Score the nodes requested by each search, and yield those that could enter its beam."""
    first_row = next(rows)
    content, requests = _read_block(chain([first_row], rows))
    vectors = np.frombuffer(content, precision).reshape(-1, first_row["dimensions"])
    for request_row in requests:
        offsets = np.frombuffer(request_row["places"], _OFFSET_DTYPE).astype(
            NODE_INDEX_DTYPE
        )
        scores = np.einsum(
            "ij,j->i",
            vectors.take(offsets, axis=0),
            np.frombuffer(request_row["target"]),
        )
        top_indices = np.flatnonzero(~(scores < request_row["floor"]))
        if len(top_indices) > width:
            top_indices = _top_k_indices(scores, offsets, width)
        if len(top_indices):
            scored = np.empty(len(top_indices), _SCORED_NODE_DTYPE)
            scored["number"], scored["score"] = (
                first_row["first"] + offsets[top_indices],
                scores[top_indices],
            )
            yield {"key": request_row["key"], "scored": scored.tobytes()}


def advance(width: int, wanted: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Merge newly scored nodes into a search's beam.

    Nodes that enter the beam form the next frontier. The search ends when none of them ranks in the top `wanted`.
    """
    search, *responses = rows
    previous_beam = np.frombuffer(search["beam"], _SCORED_NODE_DTYPE)
    candidates = np.concatenate(
        [previous_beam, _concat_buffers(responses, "scored", _SCORED_NODE_DTYPE)]
    )
    top_indices = _top_k_indices(candidates["score"], candidates["number"], width)
    beam = candidates[top_indices]
    is_new = top_indices >= len(previous_beam)
    if is_new[:wanted].any():
        frontier = _by_block(np.sort(beam["number"][is_new]), search["block_nodes"])
        yield search | {"beam": beam.tobytes(), "frontier": frontier}
    else:
        yield search | {
            "target": None,
            "beam": beam[:wanted].tobytes(),
            "frontier": [],
            "best": beam[:wanted].tolist(),
        }


def _read_block(rows: Iterator[dict]) -> tuple[bytes, Iterator[dict]]:
    """Return the concatenated content of a block's pages, and the request rows that follow them."""
    pages = []
    for row in rows:
        if row["content"] is None:
            return b"".join(pages), chain([row], rows)
        pages.append(row["content"])
    return b"", rows


def _concat_buffers(rows: Sequence[dict], column: str, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(row[column] for row in rows), dtype)


def _by_block(node_indices: np.ndarray, block_size: int) -> list[dict]:
    """Group sorted node indices by block, packing them as offsets within each block."""
    blocks = node_indices // block_size
    offsets = (node_indices - blocks * block_size).astype(_OFFSET_DTYPE)
    bounds = [*np.flatnonzero(np.diff(blocks, prepend=-1)).tolist(), len(node_indices)]
    return [
        {"block": int(blocks[start]), "places": offsets[start:end].tobytes()}
        for start, end in pairwise(bounds)
    ]


def make_brute_force_scan(
    precision: str, queries: dict[int, np.ndarray], wanted: int
) -> Callable:
    """Build a brute-force scan that yields each batch's top `wanted` nodes per query, for a small set of queries."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["packed"])
            for size in sizes.unique():
                sub_batch = batch.filter(pc.equal(sizes, size))
                nodes = sub_batch["node"].to_numpy()
                vectors = (
                    to_bytes_and_offsets(sub_batch["packed"])[0]
                    .view(precision)
                    .reshape(len(nodes), -1)
                )
                for key, query in queries.items():
                    if len(query) == vectors.shape[1]:
                        scores = np.einsum("ij,j->i", vectors, query)
                        top_indices = _top_k_indices(scores, nodes, wanted)
                        matches = {
                            "key": np.full_like(top_indices, key),
                            "node": nodes[top_indices],
                            "score": scores[top_indices],
                        }
                        yield pa.record_batch(matches)

    return scan_batches


def _top_k_indices(scores: np.ndarray, nodes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by the smaller node id."""
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(~(scores < kth_score))
    return candidates[np.lexsort((nodes[candidates], -scores[candidates]))[:k]]
