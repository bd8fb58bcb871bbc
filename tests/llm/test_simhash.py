"""Test SimHash fingerprints, pairs and groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from skyledger.llm import jobs, simhash
from skyledger.llm.frames import create_lookup_table
from skyledger.sources.dataset import read_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    reference_components,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples

FIELDS = "doc_id long, text string"


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (
            rows[index][0],
            fingerprints[index],
            min((rows[i][0] for i in group if rows[i][0] is not None), default=None),
        )
        for index, group in reference_components(range(len(rows)), edges).items()
    ]


def edge_case_rows() -> list[tuple]:
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a b c d",
        "A\tb\x0bc  d",
        long_text,
        f"{long_text} more",
    ]
    return [
        *enumerate(texts),
        *[(20, "repeated row")] * 3,
        (None, "one"),
        (None, "no id"),
        (3, "same id"),
    ]


def test_near_duplicate_grouping_handles_edge_cases(spark):
    actual = collect_as_tuples(
        simhash.find_near_duplicate_groups(table(spark, edge_case_rows(), FIELDS))
    )
    assert_same_rows(
        [(doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual],
        reference_groups(edge_case_rows()),
    )


@pytest.mark.parametrize(("distance", "list_length"), [(2, 128), (2, 2), (3, 40)])
def test_splitting_large_buckets_preserves_all_pairs(spark, distance, list_length):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    clustered = {
        rng.choice(centres) ^ sum(1 << 3 * bit for bit in rng.sample(range(22), i % 4))
        for i in range(600)
    }
    fingerprints = sorted(
        bits - 2**63 for bits in clustered | {rng.getrandbits(64) for _ in range(300)}
    )
    pairs_df = simhash.find_close_pairs(
        create_lookup_table(spark, list(zip(fingerprints)), "fingerprint long"),
        distance,
        list_length,
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    deduplicated = collect_as_dicts(
        simhash.drop_near_duplicates(table(spark, edge_case_rows(), FIELDS))
    )
    assert sorted((row["doc_id"] for row in deduplicated), key=str) == [
        0,
        11,
        20,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        None,
    ]
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [], FIELDS)).collect() == []


def test_simhash_groups_job_matches_brute_force(spark, small_dir):
    expected = reference_groups(
        collect_as_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_same_rows(
        jobs.simhash_groups(spark, small_dir),
        [(doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected],
    )
