"""Test embedding deduplication and nearest-neighbour search against a brute-force reference."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from skyledger.llm import graph_walk, jobs
from skyledger.llm.embedding_dedup import find_near_duplicate_vectors
from skyledger.llm.neighbours import NeighbourGraph
from skyledger.session import overridden
from skyledger.sources.dataset import read_table
from tests.llm.support import reference_components, table
from tests.support import assert_same_rows, collect_as_tuples

FIELDS = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def reference_duplicates(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    groups = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, min(group), vec_id == min(group))
        for vec_id, group in groups.items()
    ]


def reference_neighbours(
    embeddings: dict[int, np.ndarray], queries: dict[int, np.ndarray], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query_vector in queries.items():
        scored = sorted(
            (-float(np.dot(query_vector, vector)), vec_id)
            for vec_id, vector in embeddings.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def assert_valid_neighbours(
    actual: list[tuple], embeddings: dict, queries: dict, k: int
) -> None:
    expected = reference_neighbours(embeddings, queries, k)
    assert len(actual) == len(expected)
    assert len(
        {(q, vec_id) for q, _, vec_id, _ in actual}
        & {(q, vec_id) for q, _, vec_id, _ in expected}
    ) >= 0.9 * len(expected)
    by_query = defaultdict(list)
    for query_id, _, vec_id, score in sorted(actual):
        assert vec_id != query_id and score == pytest.approx(
            np.dot(queries[query_id], embeddings[vec_id]), abs=1e-12
        )
        by_query[query_id].append((-score, vec_id))
    assert all(ranking == sorted(set(ranking)) for ranking in by_query.values())


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tile_rows"),
    [(64, 0.95, 32_768), (21, 0.9, 60), (9, 0.99999, 8)],
)
def test_deduplication_matches_brute_force_near_threshold(
    spark, dimensions, threshold, tile_rows
):
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((150, dimensions))
    # One cluster holds a third of the rows, and the noise is scaled to put cosine similarities near the threshold.
    cluster_ids = np.concatenate([rng.integers(0, 150, 400), np.zeros(200, int)])
    vectors = centres[cluster_ids] + np.sqrt(1 / threshold - 1) * rng.standard_normal(
        (600, dimensions)
    )
    vectors = np.vstack([vectors, vectors[[5] * 30], 7 * vectors[:10]])
    expected = reference_duplicates(vectors, threshold)
    assert 100 < sum(row[3] for row in expected) < 400
    embeddings_df = table(spark, enumerate(vectors.tolist()), FIELDS)
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, threshold, tile_rows=tile_rows),
        expected,
    )


def test_deduplication_handles_edge_cases(spark, as_if_huge):
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = table(
        spark,
        [*enumerate(INVALID_VECTORS * 2), *valid_rows, (23, [-1.0, 0.0]), (24, [2.0])],
        FIELDS,
    )
    duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df),
        [*duplicates, *((i, 0, i, True) for i in [*range(12), 22, 23, 24])],
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, [], FIELDS)
    assert (
        find_near_duplicate_vectors(empty_df).collect()
        == NeighbourGraph(empty_df).search(empty_df, 3).collect()
        == []
    )


def test_search_is_exact_on_small_input_with_edge_cases(spark):
    embeddings = {
        10: [1.0, 0.0],
        11: [0.0, 1.0],
        12: [2.0, 5.0],
        13: [2.0, -1.0],
        14: [-1.0, 0.0],
    }
    embeddings |= dict.fromkeys(range(20, 32), [1.0, 1.0])
    edge_cases = [
        *enumerate(INVALID_VECTORS),
        (10, embeddings[10]),
        (None, [9.0, 9.0]),
        (40, [1.0]),
    ]
    embeddings_df = table(spark, [*edge_cases, *embeddings.items()], FIELDS)
    graph = NeighbourGraph(embeddings_df)
    for k in (4, 30):
        assert_same_rows(
            graph.search(embeddings_df, k),
            reference_neighbours(embeddings, embeddings, k),
        )


def test_nn_descent_and_search_with_hubs_clusters_and_unindexed_queries(
    spark, as_if_huge
):
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((1500, 12)) * rng.lognormal(0, 0.3, (1500, 1))
    vectors[:500] = vectors[0] + 0.02 * rng.standard_normal((500, 12))
    embeddings = dict(enumerate(vectors))
    queries = {vec_id: embeddings[vec_id] for vec_id in range(0, 1500, 50)} | dict(
        enumerate(rng.standard_normal((20, 12)), 5000)
    )
    # Use a small batch size so that the groups a task processes span multiple Arrow batches.
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        graph = NeighbourGraph(
            table(spark, embeddings.items(), FIELDS), degree=16, settled=0.2
        )
        actual = collect_as_tuples(
            graph.search(table(spark, queries.items(), FIELDS), 10, beam=64)
        )
    assert_valid_neighbours(actual, embeddings, queries, 10)
    true_edges = {
        (node, neighbour)
        for node, _, neighbour, _ in reference_neighbours(embeddings, queries, 8)
        if node in embeddings
    }
    assert len(
        true_edges & set(collect_as_tuples(graph.edges.select("node", "neighbour")))
    ) >= 0.7 * len(true_edges)


def test_nearest_neighbours_job_has_high_recall(spark, large_dir):
    rows = collect_as_tuples(
        read_table(spark, large_dir, "embeddings").select("vec_id", "embedding")
    )
    embeddings = {vec_id: np.array(vector) for vec_id, vector in rows}
    queries = {
        vec_id: vector for vec_id, vector in embeddings.items() if vec_id % 20 == 0
    }
    assert_valid_neighbours(
        collect_as_tuples(jobs.nearest_neighbours(spark, large_dir)),
        embeddings,
        queries,
        20,
    )


def test_search_spans_blocks_and_tunes_beam_width_on_sample_only(spark, monkeypatch):
    monkeypatch.setattr(graph_walk, "_BLOCK_NODES", (150, 150))
    embeddings = dict(enumerate(np.random.default_rng(3).standard_normal((400, 48))))
    embeddings_df = table(spark, embeddings.items(), FIELDS)
    original_walk = graph_walk.BlockedGraph.walk
    with mock.patch.object(
        graph_walk.BlockedGraph, "walk", autospec=True, side_effect=original_walk
    ) as walk_spy:
        actual = collect_as_tuples(
            NeighbourGraph(embeddings_df, degree=4).search(
                embeddings_df, 20, beam=21, recall_queries=100
            )
        )
    assert_valid_neighbours(actual, embeddings, embeddings, 20)
    *sample_counts, remaining_count = (
        call.args[1].count() for call in walk_spy.call_args_list
    )
    assert (
        len(sample_counts) > 1
        and set(sample_counts) == {100}
        and remaining_count == 300
    )
