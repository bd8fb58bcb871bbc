"""A blocked Bloom filter stored as a table, so that it does not have to fit on a single machine.

A key sets one bit in each of the eight 64-bit words of a single block (Putze, Sanders and Singler,
2007). Building is a grouped bitwise OR and probing is an equi-join. At 32 keys per block, the filter
uses about two bytes per key and has a false positive rate of about 0.1%.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import fits_broadcast, lookup_join
from skyledger.sources.scratch import stage

_WORDS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 32


def _block_index(key_hash: Column, num_blocks: int) -> Column:
    return F.pmod(key_hash, F.lit(num_blocks))


def _bit_masks(key_hash: Column) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, derived from successive bytes of a second hash."""
    second_hash = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    return {
        word: F.call_function(
            "shiftleft",
            one,
            F.shiftright(second_hash, 8 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORDS)
    }


def build_filter(df: DataFrame, key_hash: Column, expected_keys: int) -> DataFrame:
    """Build a Bloom filter from 64-bit key hashes. Duplicate keys take no extra space."""
    num_blocks = max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))
    hash_col = F.col("_hash")
    return (
        df.select(key_hash.alias("_hash"))
        .groupBy(_block_index(hash_col, num_blocks).alias("block"))
        .agg(
            *[F.bit_or(mask).alias(word) for word, mask in _bit_masks(hash_col).items()]
        )
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: false if the key is definitely not in the materialised Bloom filter, otherwise true."""
    metadata = bloom_filter.select("blocks").first()
    hash_col = F.col("_hash")
    hashed = df.withColumn("_hash", key_hash).withColumn(
        "block", _block_index(hash_col, metadata[0] if metadata else 1)
    )
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(hash_col).items()
        ],
    )
    joined = lookup_join(hashed, bloom_filter.drop("blocks"), ["block"], "left")
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def bloom_filtered_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `left_semi` or `left_anti` `lookup_join`, optimised for when few fact rows match.

    If the lookup is too large to broadcast, a Bloom filter is applied first so only candidate matches are shuffled.
    """
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, keys, how, small=True)
    key_hash = F.xxhash64(*keys)
    bloom_filter = stage(build_filter(lookup, key_hash, lookup.count()))
    # Equal values hash differently if their data types differ.
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes or not fits_broadcast(
        bloom_filter
    ):
        return lookup_join(facts, lookup, keys, how, small=False)
    probed = probe_filter(facts, key_hash, bloom_filter, "_may_match")
    joined = lookup_join(probed.where("_may_match"), lookup, keys, how, small=False)
    return (
        joined if how == "left_semi" else joined.union(probed.where("NOT _may_match"))
    ).drop("_may_match")
