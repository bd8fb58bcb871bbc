"""Test each stage of the corpus pipeline."""

import hashlib
from collections import Counter

import corpus_pipeline
from skyledger.sources.dataset import read_table
from skyledger.sources.scratch import stage
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.llm.test_simhash import reference_groups
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    source_df = read_table(spark, small_dir, "documents")
    rows = collect_as_tuples(source_df)
    invalid_rows = [
        (-1, None),
        (-2, ""),
        (-3, "404"),
        (-4, generate_text(1, 200, "ка ло ми ру")),
    ]
    edge_cases = [
        (*row, None, None, None)
        for row in [*invalid_rows, (-5, f"{rows[0][1]} {rows[1][1]}" * 5)]
    ]
    docs_df = table(spark, [*rows, *rows[:20], *edge_cases], source_df.schema.toDDL())
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, small_dir))
        stage_outputs.append(collect_as_dicts(docs_df))
    filtered, deduplicated, mixed, tokenized = stage_outputs

    assert {row["doc_id"] for row in filtered if row["doc_id"] < 0} == {-5} and len(
        filtered
    ) > 0.97 * (len(rows) + 20)
    canonical_ids = {
        group_id
        for _, _, group_id in reference_groups(
            [(row["doc_id"], row["text"]) for row in filtered]
        )
    }
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(canonical_ids)
    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert set(doc_counts) < canonical_ids and max(doc_counts.values()) == 2
    words_before, words_after = (
        [len(row["text"].split()) for row in stage_rows]
        for stage_rows in (deduplicated, mixed)
    )
    assert abs(sum(words_after) - 1.5 * sum(words_before)) <= max(words_before)
    assert_extra_columns_preserved(mixed)
    digests = [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in mixed
    ]
    assert_same_rows(
        [(row["doc_id"], row["decoded_sha256"]) for row in tokenized], digests
    )


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
