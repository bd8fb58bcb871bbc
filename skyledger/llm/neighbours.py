"""Approximate nearest neighbour search by inner product, using a single k-NN graph over all vectors.

The graph is built with NN-descent (Dong, Charikar and Li, 2011): a neighbour's neighbour is likely a neighbour.
Each iteration runs a local join over every node's forward and reverse neighbours and keeps each node's
top-scoring edges. Queries traverse the graph greedily, joining their best candidates to their neighbours per hop.

Both phases are iterative Spark joins that materialize a table after every step. Reverse neighbours are pruned by
score before the shuffle, limiting groups to a few hundred nodes during the build. See `graph_walk` for the search.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import graph_steps
from skyledger.llm.frames import map_values, quoted_col
from skyledger.llm.graph_walk import BlockedGraph
from skyledger.llm.vectors import valid_vector_or_null
from skyledger.operators.joins import fits_broadcast, lookup_join
from skyledger.session import overridden
from skyledger.sources.scratch import IterationStager, stage

_log = logging.getLogger(__name__)

_RANDOM_GROUPINGS = 2
_RANDOM_GROUP_SIZE = 256
# A node appears in dozens of neighbourhoods, so the top two from each cover nearly all its nearest neighbours.
_PROPOSALS_PER_NODE = 2
_ENTRY_POINTS = 4
_EDGE_SCHEMA = "node long, neighbour long, score double"
# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class _ByNode:
    """A materialized lookup table with one row per node. The broadcast size check runs once for all joins."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "_ByNode":
        return cls(rows, fits_broadcast(rows))

    def joined_to(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.rows, ["node"], "left", self.small)


class NeighbourGraph:
    """A graph index of all valid vectors. Identical vectors share a node, identified by their minimum id.

    Null ids are excluded, as are vectors that are null, zero or have a null or non-finite component. Duplicate
    ids are deduplicated by keeping the maximum vector. Vectors of different dimensions are never neighbours.

    Each node keeps `degree` neighbours. NN-descent converges when the fraction of edges updated in an iteration
    is at most `settled`; a lower threshold gives a slower build and a more accurate search.
    """

    def __init__(
        self,
        rows: DataFrame,
        degree: int = 32,
        settled: float = 0.35,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ):
        vectors = stage(_deduplicate_vectors_by_id(rows, vec_id, embedding))
        self._precision = (
            "<f4" if dict(vectors.dtypes)["vector"] == "array<float>" else "<f8"
        )
        packed = _pack_arrays(F.col("vector"), self._precision)
        distinct_vectors = vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        self._nodes = stage(
            distinct_vectors.withColumns(
                {"packed": packed, "dimensions": F.size("vector")}
            )
        )
        self._copies = lookup_join(
            vectors,
            self._nodes.where("copies > 1").select("vector", "node"),
            ["vector"],
        )
        self._vectors = _ByNode.of(self._nodes.select("node", "packed"))

        groups = self._random_groups()
        stager = IterationStager(rows.sparkSession)
        self.edges = stager.stage(
            _select_top_neighbours,
            self._meet(groups, max(1, degree // _RANDOM_GROUPINGS)),
            degree,
        )
        update_rate = 1.0
        while update_rate > settled:
            with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
                self.edges = stager.stage(self._descend, degree)
            update_rate = self.edges.agg(
                F.zeroifnull(F.avg(F.col("fresh").cast("int")))
            ).first()[0]
        # Random links let the search escape clusters that are otherwise disconnected.
        links = (
            _build_neighbourhoods(self.edges, degree)
            .select("node", "neighbour")
            .union(groups.select("node", "next"))
        )
        self._blocks = BlockedGraph(
            self._nodes, links, 2 * degree + _RANDOM_GROUPINGS, self._precision
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 224,
        min_recall: float = 0.92,
        recall_queries: int = 200,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, one-based `rank`, `vec_id` and the exact `score`.

        Ties go to the smaller id, and the query's own id is excluded. Queries are validated and deduplicated like
        the indexed rows. Recall is measured against brute force on a sample of `recall_queries` queries, and the
        beam width doubles until recall reaches `min_recall` or the beam covers the whole index.
        The remaining queries are then searched once with that beam width.
        """
        initial_states = stage(
            self._starts(_deduplicate_vectors_by_id(queries, vec_id, embedding))
        )
        sample = (
            initial_states.orderBy(F.xxhash64("key"))
            .select("key", "target")
            .take(recall_queries)
        )
        ground_truth = self._exact_pairs(
            {key: np.frombuffer(query_vector) for key, query_vector in sample}, k
        )
        beam = max(beam, k + 1)
        is_sampled = F.col("key").isin([key for key, _ in sample])
        while True:
            results = self._found(initial_states.where(is_sampled), beam, k)
            result_pairs = results.select("query_id", "vec_id")
            recall = (
                len(ground_truth.intersection(result_pairs.collect()))
                / len(ground_truth)
                if ground_truth
                else 1.0
            )
            _log.info(
                "recall %.3f on %d queries with a beam of %d", recall, len(sample), beam
            )
            if recall >= min_recall or beam >= self._nodes.count():
                remaining = initial_states.where(~is_sampled)
                return (
                    results
                    if remaining.isEmpty()
                    else results.union(self._found(remaining, beam, k))
                )
            beam *= 2

    def _random_groups(self) -> DataFrame:
        """Assign nodes to random groups several times, linking each node to the `next` one in its group."""
        group_counts = self._nodes.groupBy("dimensions").agg(
            F.ceil(F.count("*") / _RANDOM_GROUP_SIZE).alias("groups")
        )
        nodes = lookup_join(
            self._nodes.select("node", "dimensions"), group_counts, ["dimensions"]
        )
        nodes = nodes.withColumn(
            "deal", F.explode(F.lit(list(range(_RANDOM_GROUPINGS))))
        )
        node_hash = F.xxhash64("node", "deal")
        group_key = (
            F.pmod(node_hash, "groups") * _RANDOM_GROUPINGS + F.col("deal")
        ) * 2**24 + F.col("dimensions")
        groups = _repartition_by_key(
            nodes.select(
                group_key.alias("key"),
                "node",
                node_hash.alias("draw"),
                F.lit(True).alias("fresh"),
            )
        )
        return groups.withColumn(
            "next", F.lead("node").over(Window.partitionBy("key").orderBy("draw"))
        )

    def _with_vectors(self, members: DataFrame) -> DataFrame:
        """Join the vectors, then partition and sort by `key` so each group is contiguous.

        A broadcast join preserves the existing layout, so Spark skips the shuffle and sort in that case.
        """
        return (
            self._vectors.joined_to(members)
            .repartition("key")
            .sortWithinPartitions("key")
        )

    def _meet(self, members: DataFrame, proposals_per_node: int) -> DataFrame:
        groups = self._with_vectors(members.select("key", "node", "fresh"))
        candidates = groups.mapInArrow(
            graph_steps.make_local_join(self._precision, proposals_per_node),
            _EDGE_SCHEMA,
        )
        return candidates.withColumn("fresh", F.lit(True))

    def _descend(self, degree: int) -> DataFrame:
        """Run one NN-descent iteration: score pairs within each neighbourhood and keep each node's top edges."""
        neighbourhoods = _build_neighbourhoods(self.edges, degree).withColumnRenamed(
            "node", "key"
        )
        candidates = self._meet(
            neighbourhoods.withColumnRenamed("neighbour", "node"), _PROPOSALS_PER_NODE
        )
        return _select_top_neighbours(
            self.edges.withColumn("fresh", F.lit(False)).unionByName(candidates), degree
        )

    def _starts(self, queries: DataFrame) -> DataFrame:
        """Initialize each search with a few fixed entry points, plus the query's own vector if it is indexed."""
        row_number = F.row_number().over(
            Window.partitionBy("dimensions").orderBy(F.xxhash64("node"))
        )
        entry_nodes = self._blocks.numbers.withColumn("place", row_number).where(
            F.col("place") <= _ENTRY_POINTS
        )
        entry_points = stage(
            entry_nodes.groupBy("dimensions").agg(
                F.collect_list("number").alias("entries")
            )
        )
        target = F.col("vector").cast("array<double>").alias("target")
        query_vectors = queries.select(
            F.col("vec_id").alias("key"), target, F.size("vector").alias("dimensions")
        )
        query_vectors = lookup_join(
            query_vectors, entry_points, ["dimensions"]
        ).withColumn("digest", F.xxhash64("target"))
        digests = self._nodes.select("node", F.xxhash64(target).alias("digest")).join(
            self._blocks.numbers, "node"
        )
        nodes_by_digest = digests.groupBy("digest", "dimensions").agg(
            F.min("number").alias("number")
        )
        packed_entries = _pack_arrays(
            F.array_compact(F.array_append("entries", F.col("number"))),
            graph_steps.NODE_INDEX_DTYPE.str,
        )
        joined = lookup_join(
            query_vectors, stage(nodes_by_digest), ["digest", "dimensions"], "left"
        )
        packed = joined.withColumns(
            {"target": _pack_arrays(F.col("target"), "<f8"), "entries": packed_entries}
        )
        return packed.select("key", "dimensions", "target", "entries")

    def _found(self, initial_states: DataFrame, beam: int, k: int) -> DataFrame:
        with overridden(initial_states.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return stage(
                self._ranked(self._blocks.walk(initial_states, beam, k + 1), k)
            )

    def _exact_pairs(
        self, query_vectors: dict[int, np.ndarray], k: int
    ) -> set[tuple[int, int]]:
        """Compute exact neighbours for a bounded sample of queries in one scan of all nodes."""
        scan = graph_steps.make_brute_force_scan(self._precision, query_vectors, k + 1)
        candidates = self._vectors.rows.mapInArrow(
            scan, "key long, node long, score double"
        )
        return (
            set(self._ranked(candidates, k).select("query_id", "vec_id").collect())
            if query_vectors
            else set()
        )

    def _ranked(self, candidates: DataFrame, k: int) -> DataFrame:
        """Expand candidate nodes to vector ids and return the top `k` per query.

        Among identical vectors, only the smallest ids can rank in the top `k`.
        """
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        duplicates = self._copies.select(
            "node", "vec_id", row_number.alias("place")
        ).where(F.col("place") <= k + 1)
        rows = candidates.join(duplicates, "node", "left").select(
            F.col("key").alias("query_id"),
            F.coalesce("vec_id", "node").alias("vec_id"),
            "score",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = rows.where("query_id != vec_id").select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked.where(F.col("rank") <= k)


def _deduplicate_vectors_by_id(
    rows: DataFrame, vec_id: str, embedding: str
) -> DataFrame:
    vectors = rows.select(
        quoted_col(vec_id).cast("long").alias("vec_id"),
        valid_vector_or_null(rows, embedding).alias("vector"),
    )
    return vectors.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _pack_arrays(arrays: Column, dtype: str) -> Column:
    return map_values(
        arrays,
        lambda batch: (np.array(values, dtype).tobytes() for values in batch),
        "binary",
    )


def _repartition_by_key(rows: DataFrame) -> DataFrame:
    """Repartition by `key` with an explicit partition count, because the input is small until it is expanded."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key"
    )


def _select_top_neighbours(edges: DataFrame, count: int) -> DataFrame:
    """Return each node's top `count` distinct neighbours. An edge is `fresh` only if all its duplicates are."""
    window = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    top_edges = edges.withColumn("place", F.dense_rank().over(window)).where(
        F.col("place") <= count
    )
    merged = top_edges.withColumns(
        {
            "fresh": F.min("fresh").over(window.rangeBetween(0, 0)),
            "before": F.lag("place").over(window),
        }
    )
    return merged.where("NOT (place <=> before)").drop("place", "before")


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Combine each node's forward and reverse neighbours, keeping the top `2 * degree`."""
    return _select_top_neighbours(
        edges.union(edges.select("neighbour", "node", "score", "fresh")), 2 * degree
    )
