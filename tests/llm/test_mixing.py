"""Test apportionment against sequential allocation, and mixtures against their token targets."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.mixing import (
    Mixture,
    MixtureConfig,
    apportion,
    allocate_capped_shares,
)
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples

FIELDS = "doc_id long, source string, text string"
RECIPE = MixtureConfig(
    {"big": 1, "mid": 1, None: 2, "absent": 1},
    share=1.2,
    max_epochs=3,
    shards=4,
    tolerance=0.01,
)


def corpus() -> list[tuple]:
    sources = ["big"] * 150 + ["mid"] * 40 + [None] * 10 + ["unweighted"] * 5
    return [
        (doc_id, source, generate_text(doc_id, 5 + doc_id % 30))
        for doc_id, source in enumerate(sources)
    ]


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def test_apportion_matches_sequential_allocation():
    rng = random.Random(6)
    for _ in range(200):
        weights = [rng.choice([1, 2, 3, 0.7, 50]) for _ in range(rng.randint(1, 7))]
        caps, allocated = [rng.randint(0, 40) for _ in weights], [0] * len(weights)
        for blocks in range(1, 100):
            if eligible := [
                source
                for source in range(len(weights))
                if allocated[source] < caps[source]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda source: weights[source]
                        / (2 * allocated[source] + 1),
                    )
                ] += 1
            assert apportion(blocks, weights, caps) == allocated


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(120, [3, 1, 2], [30, 100, 50]) == [30, 40, 50]
    assert allocate_capped_shares(500, [3, 1], [30, 0]) == [30, 0]


def test_quotas_spans_and_documents_are_consistent(spark, as_if_huge):
    mixture = Mixture(table(spark, corpus(), FIELDS), F.length("text"), RECIPE)
    rows = collect_as_dicts(mixture.taken())
    spans = collect_as_dicts(mixture.spans())
    block_tokens = mixture.block_tokens
    tokens_by_source = sum_by_key((row["source"], row["taken"]) for row in rows)
    assert block_tokens > 1 and tokens_by_source["unweighted"] == 0
    assert all(
        abs(tokens_by_source[row["source"]] - row["target"]) <= 2 * block_tokens
        for row in rows
    )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    assert sum_by_key((span["doc_id"], span["tokens"]) for span in spans) == sum_by_key(
        (r["doc_id"], r["taken"]) for r in rows
    )
    doc_sizes = {row["doc_id"]: row["size"] for row in rows}
    assert all(
        0 <= span["first_token"] <= doc_sizes[span["doc_id"]] - span["tokens"]
        for span in spans
    )

    quotas = sum_by_key(
        ((source, shard), blocks * block_tokens)
        for source, shard, blocks in collect_as_tuples(mixture.quotas())
    )
    assert (
        sum_by_key(((span["source"], span["shard"]), span["tokens"]) for span in spans)
        == quotas
    )
    assert all(
        abs(tokens - tokens_by_source[source] / 4) <= 2 * block_tokens
        for (source, _), tokens in quotas.items()
    )

    documents = collect_as_dicts(mixture.documents())
    expected_counts = sum_by_key(
        (row["doc_id"], int(row["taken"] / row["size"] + 0.5)) for row in rows
    )
    assert Counter(row["doc_id"] for row in documents) == expected_counts
    assert_extra_columns_preserved(documents)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def collect_sample(rows: list[tuple], config: MixtureConfig) -> set[tuple]:
        return set(
            collect_as_tuples(
                Mixture(table(spark, rows, FIELDS), F.length("text"), config).taken()
            )
        )

    assert (
        collect_sample(corpus()[::-1], RECIPE)
        == collect_sample(corpus(), RECIPE)
        != collect_sample(corpus(), replace(RECIPE, seed=1))
    )


def test_standard_mixture_handles_edge_cases(spark):
    rows = [
        (1, "B", "a\tb\xa0c"),
        (2, "B", None),
        (3, "a", ""),
        *[(4, "c", "w " * 10)] * 9,
        (None, None, "x " * 8),
    ]
    mixture = jobs.build_standard_mixture(table(spark, rows, FIELDS))
    actual = collect_as_dicts(mixture.taken())
    targets = {"B": 4, "a": 0, "c": 130, None: 16}
    assert (
        len(actual) == len(rows)
        and {row["source"]: row["target"] for row in actual} == targets
    )
    assert dict(sum_by_key((row["source"], row["taken"]) for row in actual)) == targets
    assert Counter(row.doc_id for row in mixture.documents().collect()) == {
        1: 2,
        4: 13,
        None: 2,
    }


def test_handles_empty_input(spark):
    assert jobs.build_standard_mixture(table(spark, [], FIELDS)).taken().collect() == []


def test_source_mix_job_meets_targets(spark, small_dir):
    rows = collect_as_dicts(jobs.source_mix(spark, small_dir))
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert dict(
        sum_by_key((row["source"], row["taken"]) for row in rows)
    ) == pytest.approx(targets, rel=0.005)
    source_sizes = sum_by_key((row["source"], row["size"]) for row in rows)
    assert_same_rows(
        {(row["source"], row["source_size"]) for row in rows}, source_sizes.items()
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
