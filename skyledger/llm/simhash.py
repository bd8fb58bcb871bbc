"""Near-duplicate text detection using 64-bit SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. Distinct fingerprints
are indexed by (position, byte), and those sharing a posting list form candidate pairs. Candidates with at
least `8 - d` matching bytes are then verified by Hamming distance.

A byte has only 256 values, so posting lists grow with the corpus. Before the self-join, an oversized list is
split on the next byte its members could share, until it is small enough or all `8 - d` bytes are fixed. Every
pair within the distance still shares at least one list.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from operator import add

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import map_values, quoted_col, resample
from skyledger.operators.components import connected_components
from skyledger.operators.joins import fits_broadcast, lookup_join
from skyledger.sources.scratch import stage

_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_POSTING_LIST_KEYS = ["positions", "bytes"]


def compute_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time, and tied bits are 0.
    Text with fewer than `shingle_words` words forms one shingle; null or blank text has fingerprint 0.
    """
    return map_values(
        text.cast("binary"), partial(_iter_simhashes, shingle_words), "long"
    )


def _iter_simhashes(shingle_words: int, texts: Iterator[bytes | None]) -> Iterator[int]:
    for text in texts:
        words = (text or b"").lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            stop = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
            shingles = map(
                b" ".join,
                zip(
                    *(words[start + offset : stop + offset] for offset in range(width)),
                    strict=True,
                ),
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
            )
            bit_counts += (
                np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
            )
        yield int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, split_threshold: int = 128
) -> DataFrame:
    """Return all fingerprint pairs (`one` < `other`) within Hamming distance `max_distance`.

    The input must be a materialized table of distinct `fingerprint` values. Posting lists longer than
    `split_threshold` are split, which affects performance but not the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("a shared byte is only guaranteed at distances from 0 to 7")
    postings = stage(_build_posting_lists(fingerprints, max_distance, split_threshold))
    left, right = (
        postings.withColumnRenamed("fingerprint", side) for side in ("one", "other")
    )
    diff_bits = F.col("one").bitwiseXOR(F.col("other"))
    byte_matches = [
        F.shiftrightunsigned(diff_bits, 8 * position).bitwiseAND(0xFF) == 0
        for position in range(_FINGERPRINT_BYTES)
    ]
    return (
        left.join(right, _POSTING_LIST_KEYS)
        .where(F.col("one") < F.col("other"))
        .withColumn(
            "shared_bytes",
            reduce(add, (is_match.cast("int") for is_match in byte_matches)),
        )
        .where(F.col("shared_bytes") >= _FINGERPRINT_BYTES - max_distance)
        .where(F.bit_count(diff_bits) <= max_distance)
        .select("one", "other")
        .distinct()
    )


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Build the inverted index. `positions` is the bitmask of a list's shared bytes, and `bytes` holds their values."""
    pending = fingerprints.select(
        "fingerprint", F.lit(-1).alias("last"), F.lit(0).cast("long").alias("positions")
    )
    completed = []
    num_fingerprints = fingerprints.count()
    num_required = _FINGERPRINT_BYTES - max_distance
    for num_shared in range(1, num_required + 1):
        # At most `max_distance` differing bytes can precede a close pair's n-th shared byte.
        postings = (
            pending.withColumn(
                "last",
                F.explode(
                    F.sequence(F.col("last") + 1, F.lit(num_shared - 1 + max_distance))
                ),
            )
            .withColumn("positions", F.expr("positions | shiftleft(255L, 8 * last)"))
            .withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("positions")))
        )
        if (
            num_shared < num_required
            and num_fingerprints > split_threshold * 256**num_shared
        ):
            # The average list already exceeds the threshold, so skip counting and split them all.
            pending = postings
            continue
        oversized_keys = stage(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .where(F.col("count") > split_threshold)
            .select(*_POSTING_LIST_KEYS)
        )
        if num_shared == num_required or oversized_keys.isEmpty():
            completed.append(postings)
            break
        can_broadcast = fits_broadcast(oversized_keys)
        completed.append(
            lookup_join(
                postings, oversized_keys, _POSTING_LIST_KEYS, "left_anti", can_broadcast
            )
        )
        pending = stage(
            lookup_join(
                postings, oversized_keys, _POSTING_LIST_KEYS, "left_semi", can_broadcast
            ).drop("bytes")
        )
    return reduce(
        DataFrame.union,
        (df.select(*_POSTING_LIST_KEYS, "fingerprint") for df in completed),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Identical fingerprints are indexed only once. Null and empty texts have fingerprint 0 and are matched like
    any other. Rows with null ids are matched too; a group containing only null ids has a null `component_id`.
    """
    rows = _assign_duplicate_groups(
        docs,
        {"doc_id": quoted_col(doc_id)},
        quoted_col(text),
        shingle_words,
        max_distance,
    )
    return rows.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the minimum id (nulls last)."""
    keys = {"doc_id": quoted_col(doc_id), "digest": F.xxhash64(quoted_col(text))}
    rows = _assign_duplicate_groups(
        docs, keys, quoted_col(text), shingle_words, max_distance
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("digest") == F.col("leader.digest")
    )
    plan = rows.groupBy(*keys).agg(
        F.count("*").alias("present"), F.max(is_canonical.cast("long")).alias("wanted")
    )
    return resample(docs, keys, plan)


def _assign_duplicate_groups(
    docs: DataFrame,
    keys: dict[str, Column],
    text: Column,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's keys and fingerprint, with the keys of its group's canonical row in `leader`."""
    columns = {**keys, "fingerprint": compute_simhash(text, shingle_words)}
    rows = stage(docs.select(*(value.alias(name) for name, value in columns.items())))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *keys)
    fingerprints = stage(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_close_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    assignments = lookup_join(fingerprints, components, ["fingerprint"], "left")
    assignments = stage(
        assignments.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = assignments.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("members")
    )
    # Most rows are singletons and already canonical, so only groups with duplicates need a lookup.
    duplicate_groups = stage(groups.where(F.col("members") > 1).drop("members"))
    canonical_keys = stage(
        lookup_join(assignments, duplicate_groups, ["root"]).select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(rows, canonical_keys, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", sort_key)
    )
