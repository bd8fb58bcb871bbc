"""Greedy beam search over a neighbour graph stored in blocks of consecutively numbered nodes.

A search visits thousands of nodes, so node vectors are never shuffled to it. Instead, it sends each block its query
vector and a packed list of node offsets, and gets back the scores that can enter its beam. Each hop takes two such
joins: one to fetch the frontier's edges, and one to score the nodes they lead to.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import graph_steps
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import Series, total
from skyledger.sources.scratch import IterationStager, stage

# A task holds one block in memory at a time. Offsets within a block must fit in two bytes.
_BLOCK_NODES = (2**12, 2**16)
_BLOCK_COMPONENTS = 2**22
# Total beam size across all searches processed by one task.
_TASK_BEAM_NODES = 50_000

_BLOCK_KEYS = ("dimensions", "block")
_PAGE_SCHEMA = "dimensions int, block int, first int, vectors binary, links binary"
_REQUEST_SCHEMA = (
    "dimensions int, block int, key long, target binary, floor double, places binary"
)
_SEARCH_SCHEMA = (
    "key long, dimensions int, block_nodes int, target binary, beam binary, "
    "frontier array<struct<block: int, places: binary>>, best array<struct<number: int, score: double>>"
)


class BlockedGraph:
    """A block-partitioned graph of `nodes` and their `links`, with at most `max_degree` links per node.

    Nodes of each dimensionality are numbered in id order, so breaking ties by number or by id is equivalent.
    """

    def __init__(
        self, nodes: DataFrame, links: DataFrame, max_degree: int, precision: str
    ):
        self._most_links = max_degree
        self._precision = precision
        num_nodes, (min_block_size, max_block_size) = nodes.count(), _BLOCK_NODES
        if num_nodes >= 2**31:
            raise ValueError("a graph holds fewer than 2**31 distinct vectors")
        nodes_per_core = math.ceil(
            num_nodes / nodes.sparkSession.sparkContext.defaultParallelism
        )
        self._block_limit = min(max_block_size, max(min_block_size, nodes_per_core))
        ranked = Series.of(nodes.select("dimensions", "node"), ["dimensions"], ["node"])
        ranked = ranked.running({"rank": total(F.lit(1))}).rows
        self.numbers = stage(
            ranked.select(
                "dimensions", "node", (F.col("rank") - 1).cast("int").alias("number")
            )
        )

        edges = lookup_join(
            links,
            self.numbers.select(F.col("node").alias("neighbour"), "number"),
            ["neighbour"],
        )
        adjacency = edges.groupBy("node").agg(F.collect_set("number").alias("links"))
        rows = self.numbers.join(nodes.select("node", "packed"), "node").join(
            adjacency, "node", "left"
        )
        block = F.floor(F.col("number") / self._block_nodes()).cast("int")
        self._blocks = self.numbers.agg(F.zeroifnull(F.max(block))).first()[0] + 1
        paginate = partial(graph_steps.paginate, max_degree)
        self._pages = stage(
            self._by_block(
                rows.withColumn("block", block), "number", paginate, _PAGE_SCHEMA
            )
        )

    def walk(self, queries: DataFrame, beam: int, top_k: int) -> DataFrame:
        """Search from each `key`'s packed `entries` until all searches converge, and return their best nodes."""
        stager = IterationStager(queries.sparkSession)
        num_active = queries.count()
        searches = queries.select(
            "key", "dimensions", self._block_nodes(), "target", F.lit(b"").alias("beam")
        )
        candidates = queries.select("key", F.col("entries").alias("numbers"))
        while True:
            num_tasks = max(
                self._blocks, math.ceil(num_active * beam / _TASK_BEAM_NODES)
            )
            searches = stager.stage(
                self._hop, searches, candidates, beam, top_k, num_tasks
            )
            if not (num_active := searches.where(F.size("frontier") > 0).count()):
                best = searches.select("key", "dimensions", F.inline("best"))
                return lookup_join(best, self.numbers, ["dimensions", "number"]).select(
                    "key", "node", "score"
                )
            frontiers = searches.select("key", "dimensions", F.inline("frontier"))
            follow_links = partial(graph_steps.follow, self._most_links)
            candidates = self._ask(
                frontiers, "links", follow_links, "key long, numbers binary"
            )

    def _hop(
        self,
        searches: DataFrame,
        candidates: DataFrame,
        beam: int,
        top_k: int,
        num_tasks: int,
    ) -> DataFrame:
        searches = searches.drop("frontier", "best")
        requests = _apply_per_search(
            searches,
            candidates,
            num_tasks,
            partial(graph_steps.request, beam),
            _REQUEST_SCHEMA,
        )
        score_nodes = partial(graph_steps.score, self._precision, beam)
        scored = self._ask(requests, "vectors", score_nodes, "key long, scored binary")
        return _apply_per_search(
            searches,
            scored,
            num_tasks,
            partial(graph_steps.advance, beam, top_k),
            _SEARCH_SCHEMA,
        )

    def _block_nodes(self) -> Column:
        capacity = F.ceil(_BLOCK_COMPONENTS / F.col("dimensions"))
        return (
            F.least(capacity, F.lit(self._block_limit)).cast("int").alias("block_nodes")
        )

    def _ask(
        self, requests: DataFrame, content: str, step: Callable, fields: str
    ) -> DataFrame:
        """Process requests against their block's vectors or links. Each block's pages sort before its requests."""
        pages = self._pages.select(
            *_BLOCK_KEYS, "first", F.col(content).alias("content")
        )
        return self._by_block(
            pages.unionByName(requests, allowMissingColumns=True), "first", step, fields
        )

    def _by_block(
        self, rows: DataFrame, order: str, step: Callable, fields: str
    ) -> DataFrame:
        partitioned = rows.repartitionById(self._blocks, F.col("block"))
        return _apply_per_group(
            partitioned, _BLOCK_KEYS, F.asc_nulls_last(order), step, fields
        )


def _apply_per_search(
    searches: DataFrame,
    responses: DataFrame,
    num_tasks: int,
    step: Callable,
    fields: str,
) -> DataFrame:
    """Apply `step` to each search's state row followed by its response rows."""
    partitioned = searches.unionByName(responses, allowMissingColumns=True).repartition(
        num_tasks, "key"
    )
    return _apply_per_group(
        partitioned, ["key"], F.asc_nulls_last("dimensions"), step, fields
    )


def _apply_per_group(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Column,
    step: Callable,
    fields: str,
) -> DataFrame:
    schema = StructType.fromDDL(fields)
    mapper = graph_steps.make_group_mapper(step, keys, to_arrow_schema(schema))
    return partitioned.sortWithinPartitions(*keys, order).mapInArrow(mapper, schema)
