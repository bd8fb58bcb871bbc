"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each block is allocated to the source with the highest quotient, `weight / (2 * blocks + 1)`. Allocations never
decrease as the total grows, so each output shard receives the next range of blocks and has integer quotas
close to the weights.

Blocks are sampled once the quotas are fixed. The seed shuffles each source's documents into a circular token
sequence and selects a starting block, from which the shards read their quotas in order. One full pass is one
epoch, so no token is repeated until every token in its source has been sampled.
"""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import quoted_col, resample, create_lookup_table
from skyledger.operators.joins import lookup_join, repeat_rows
from skyledger.operators.series import slice_rows
from skyledger.sources.scratch import stage

_MIN_BUCKET_BITS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings. Unweighted sources are excluded, and the None key is the null source.

    The mixture contains `share` times the weighted sources' total tokens, capped at `max_epochs` per source.
    The block size is `block_tokens`, reduced if it would exceed the fraction `tolerance` of any source's target.
    """

    weights: Mapping[str | None, float]
    share: float = 1.0
    max_epochs: int = 1
    shards: int = 64
    block_tokens: int = 2048
    tolerance: float = 0.002
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.share, 0, *self.weights.values()) < 0
            or min(self.max_epochs, self.shards, self.block_tokens) < 1
        ):
            raise ValueError(
                "weights and share may not be negative, and epochs, shards and blocks must be positive"
            )


def allocate_capped_shares(
    amount: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate an amount in proportion to positive weights, redistributing any excess over the caps."""
    order = sorted(
        range(len(weights)), key=lambda source: caps[source] / weights[source]
    )
    remaining_weights = list(accumulate(weights[source] for source in reversed(order)))
    shares = [0.0] * len(weights)
    for source in order:
        shares[source] = float(
            min(caps[source], amount * weights[source] / remaining_weights.pop())
        )
        amount -= shares[source]
    return shares


def apportion(
    num_blocks: int, weights: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate blocks by highest quotient among sources below their cap. Ties go to the earlier source."""
    # Rounding shifts each share by at most half a block, so this is a safe lower bound that leaves few blocks.
    allocations = [
        int(share)
        for share in allocate_capped_shares(
            max(0, num_blocks - len(weights)), weights, caps
        )
    ]
    quotient_heap = [
        (-weights[source] / (2 * allocations[source] + 1), source)
        for source in range(len(weights))
    ]
    heapq.heapify(quotient_heap)
    remaining = num_blocks - sum(allocations)
    while remaining and quotient_heap:
        _, source = heapq.heappop(quotient_heap)
        if allocations[source] < caps[source]:
            allocations[source], remaining = allocations[source] + 1, remaining - 1
            heapq.heappush(
                quotient_heap,
                (-weights[source] / (2 * allocations[source] + 1), source),
            )
    return allocations


class Mixture:
    """Applies a mixture config to documents with token counts given by `size`. Only ids and sizes are shuffled.

    Null or negative sizes are treated as 0. Duplicate rows and rows with a null id count as separate documents.
    The result depends only on the rows and the config, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        config: MixtureConfig,
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self._docs, self._recipe = docs, config
        self._keys = {
            "doc_id": quoted_col(doc_id),
            "source": quoted_col(source).cast("string"),
            "digest": F.xxhash64(quoted_col(text)),
        }
        columns = {**self._keys, "size": F.greatest(size.cast("long"), F.lit(0))}
        doc_counts = docs.groupBy(
            *(value.alias(name) for name, value in columns.items())
        ).count()
        sort_hash = F.xxhash64(F.lit(config.seed), *columns, "copy_no")
        doc_metadata = stage(
            repeat_rows(doc_counts, "count").withColumn("draw", sort_hash)
        )
        self.block_tokens, self._sources = self._apportioned(doc_metadata)

        epoch_tokens = F.greatest("source_size", F.lit(1))
        first_block = F.pmod(
            F.xxhash64(F.lit(config.seed), "source"),
            F.ceil(epoch_tokens / self.block_tokens),
        )
        self._placed = (
            lookup_join(
                _add_source_offsets(doc_metadata), self._sources, ["source"], "left"
            )
            .fillna(0, ["source_size", "target", "drawn"])
            .withColumn(
                "offset",
                F.pmod(F.col("offset") - first_block * self.block_tokens, epoch_tokens),
            )
            .withColumn("ring", epoch_tokens)
        )

    def _apportioned(self, doc_metadata: DataFrame) -> tuple[int, DataFrame]:
        """Return the block size and each weighted source's cumulative block count at every shard boundary."""
        spark = doc_metadata.sparkSession
        config = self._recipe
        names = sorted(
            (name for name in config.weights if config.weights[name]),
            key=lambda name: (name is None, name),
        )
        weighted_sources = create_lookup_table(
            spark, [(name,) for name in names], "source string"
        )
        totals = doc_metadata.groupBy("source").agg(F.sum("size").alias("size"))
        size_by_source = dict(
            lookup_join(totals, weighted_sources, ["source"], "left_semi").collect()
        )
        weights = [config.weights[name] for name in names]
        sizes = [size_by_source.get(name, 0) for name in names]

        targets = allocate_capped_shares(
            config.share * sum(sizes),
            weights,
            [config.max_epochs * size for size in sizes],
        )
        block_size = max(
            1,
            int(
                min(
                    [
                        config.block_tokens,
                        *(config.tolerance * target for target in targets if target),
                    ]
                )
            ),
        )
        caps = [config.max_epochs * size // block_size for size in sizes]
        num_blocks = round(sum(targets) / block_size)
        # Use the targets as weights so a capped source is spread across all shards instead of running out early.
        target_weights = [target or 1.0 for target in targets]
        allocations = [
            apportion(num_blocks * shard // config.shards, target_weights, caps)
            for shard in range(config.shards + 1)
        ]
        rows = [
            (name, size, target, block_offsets, block_offsets[-1] * block_size)
            for name, size, target, block_offsets in zip(
                names, sizes, targets, zip(*allocations, strict=True), strict=True
            )
        ]
        schema = "source string, source_size long, target double, given array<long>, drawn long"
        return block_size, create_lookup_table(spark, rows, schema)

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` each `source` contributes to each `shard`."""
        shards = self._sources.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self._recipe.shards - 1)))
        )
        return shards.select(
            "source", "shard", F.expr("given[shard + 1] - given[shard]").alias("blocks")
        )

    def taken(self) -> DataFrame:
        """Return one row per document with its sampled token count (`taken`) and its source's size and target.

        All three are 0 for unweighted sources.
        """
        sampled_tokens = _count_sampled_tokens(F.col("offset"), F.col("size")).alias(
            "taken"
        )
        return self._placed.select(
            "doc_id", "size", "source_size", "target", sampled_tokens, "source"
        )

    def spans(self) -> DataFrame:
        """Return the exact document spans in each `shard`, as a zero-based `first_token` and a length in `tokens`."""
        # Epoch -1 covers the document that straddles the start of the first block.
        doc_epochs = self._placed.withColumn(
            "lap", F.explode(F.sequence(F.lit(-1), F.expr("drawn div ring")))
        )
        doc_start = F.col("offset") + F.col("lap") * F.col("ring")

        def build_span(block_offset: Column, shard: Column) -> Column:
            start = F.greatest(doc_start, block_offset * self.block_tokens)
            end = F.least(
                doc_start + F.col("size"), F.col("given")[shard + 1] * self.block_tokens
            )
            return F.struct(
                shard.alias("shard"),
                (start - doc_start).alias("first_token"),
                (end - start).alias("tokens"),
            )

        shard_spans = F.transform(F.slice("given", 1, self._recipe.shards), build_span)
        return doc_epochs.select(
            "doc_id",
            "source",
            F.inline(F.filter(shard_spans, lambda span: span["tokens"] > 0)),
        )

    def documents(self) -> DataFrame:
        """Return the mixture as whole input rows, each repeated as many times as it is sampled.

        At most two documents per source are partially sampled. They appear each time their middle token is sampled.
        """
        sample_count = _count_sampled_tokens(
            F.expr("offset + size div 2"), F.least("size", F.lit(1))
        )
        plan = self._placed.groupBy(*self._keys).agg(
            F.count("*").alias("present"), F.sum(sample_count).alias("wanted")
        )
        return resample(self._docs, self._keys, plan)


def _add_source_offsets(doc_metadata: DataFrame) -> DataFrame:
    """Add each document's token `offset` within its source, ordered by the `draw` hash.

    The hashes are uniform, so their high bits split each source into balanced buckets. An offset is the running
    sum within a bucket, computed by one task, plus the totals of the preceding buckets.
    """
    bucket_bits = max(
        _MIN_BUCKET_BITS,
        (doc_metadata.count() // slice_rows(doc_metadata)).bit_length(),
    )
    bucketed = doc_metadata.withColumn("slice", F.shiftright("draw", 64 - bucket_bits))
    keys = ["source", "slice"]

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("size").over(window))

    bucket_totals = bucketed.groupBy(keys).agg(F.sum("size").alias("size"))
    bucket_offsets = stage(
        bucket_totals.select(
            *keys, sum_preceding_tokens(["source"], "slice").alias("offset")
        )
    )
    local_offsets = bucketed.withColumn(
        "inside", sum_preceding_tokens(keys, "draw", "digest", "doc_id", "copy_no")
    )
    return lookup_join(local_offsets, bucket_offsets, keys).withColumn(
        "offset", F.col("offset") + F.col("inside")
    )


def _count_sampled_tokens(start: Column, num_tokens: Column) -> Column:
    """Count the tokens sampled from a circular range over all full epochs and the final partial epoch."""
    partial_epoch_tokens = F.col("drawn") % F.col("ring")

    def count_in_partial_epoch(end: Column) -> Column:
        return F.least(end, partial_epoch_tokens) + F.least(
            F.greatest(end - F.col("ring"), F.lit(0)), partial_epoch_tokens
        )

    return (
        F.expr("drawn div ring") * num_tokens
        + count_in_partial_epoch(start + num_tokens)
        - count_in_partial_epoch(start)
    )
