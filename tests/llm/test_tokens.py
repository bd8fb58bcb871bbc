"""Test encoding, decoding and prefix token counts against the `tokenizers` library."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import bpe, jobs, token_counts
from skyledger.llm.tokenizer import load_tokenizer
from skyledger.sources.dataset import read_table
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples

both_tokenizers = pytest.mark.parametrize(
    "name", [jobs.ENCODING_TOKENIZER, jobs.COUNTING_TOKENIZER]
)
FIELDS = "doc_id long, text string"
# Fragments for generating texts that exercise every pre-tokenization and normalisation rule.
PARTS = [*"aerlsvtmdT''  \n\t.!1²é中😀İΣß\x00\x1c\x85\xa0", "\N{EM SPACE}"]
PARTS += ["<|endoftext|>", "<|startoftext|>", "<|", "the"]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def edge_case_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    return [
        None,
        "",
        " ",
        "a" * 70,
        *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(count)),
    ]


@both_tokenizers
def test_token_ids_match_reference(spark, name):
    texts = [
        *edge_case_texts(3000),
        "ab" * 20_000,
        " " * 5000 + "x",
        generate_text(1, 50_000),
        "e\N{COMBINING ACUTE ACCENT}te",
    ]
    rows = collect_as_dicts(
        bpe.encode(
            table(spark, enumerate(texts), FIELDS), load_tokenizer(name)
        ).orderBy("doc_id")
    )
    assert [row["token_ids"] for row in rows] == reference_token_ids(name, texts)
    assert_extra_columns_preserved(rows)


@both_tokenizers
def test_full_vocabulary_encoding_matches_reference(spark, name):
    texts = [
        token.decode(errors="ignore") * 2
        for token in load_tokenizer(name).token_bytes.to_pylist()
    ]
    documents = ["\n".join(texts[start::20]) for start in range(20)]
    encoded_df = bpe.encode(
        table(spark, enumerate(documents), FIELDS), load_tokenizer(name)
    ).orderBy("doc_id")
    assert [
        row["token_ids"] for row in collect_as_dicts(encoded_df)
    ] == reference_token_ids(name, documents)


def test_encode_decode_round_trip(spark):
    tokenizer = load_tokenizer(jobs.ENCODING_TOKENIZER)
    texts = edge_case_texts(300) * 2
    decoded_df = bpe.decode(
        bpe.encode(table(spark, [(None, text) for text in texts], FIELDS), tokenizer),
        tokenizer,
    )
    assert_same_rows(
        decoded_df.select("text", "decoded"), [(text, text or "") for text in texts]
    )


def test_decode_handles_invalid_token_ids(spark):
    partial_emoji_ids = reference_token_ids(jobs.ENCODING_TOKENIZER, ["😀"])[0][:1]
    id_arrays = [None, [], [64, None, -1, 99_999, 65], partial_emoji_ids, [50256]]
    encoded_df = table(spark, enumerate(id_arrays), "doc_id long, token_ids array<int>")
    decoded_df = bpe.decode(encoded_df, load_tokenizer(jobs.ENCODING_TOKENIZER)).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        decoded_df,
        enumerate([None, "", "ab", "\N{REPLACEMENT CHARACTER}", "<|endoftext|>"]),
    )


@both_tokenizers
def test_prefix_counts_match_reference(spark, name):
    texts = [*edge_case_texts(1500), generate_text(2, 60)]
    counts_df = token_counts.prefix_counts(
        table(spark, enumerate(texts), FIELDS), load_tokenizer(name)
    )
    actual = [
        count
        for row in collect_as_dicts(counts_df.orderBy("doc_id"))
        for count in row["prefix_tokens"]
    ]
    prefixes = [
        (text or "")[:end] for text in texts for end in range(len(text or "") + 1)
    ]
    assert actual == list(map(len, reference_token_ids(name, prefixes)))


def test_truncation_keeps_longest_prefix_within_budget(spark):
    tokenizer = load_tokenizer(jobs.COUNTING_TOKENIZER)
    texts = edge_case_texts(100)
    budget = 4
    counts_df = token_counts.count_tokens(
        table(spark, enumerate(texts), FIELDS), tokenizer, budget
    )
    prefix_length_col = token_counts.find_longest_prefix(
        F.col("prefix_tokens"), F.lit(budget)
    )
    rows = collect_as_dicts(
        token_counts.prefix_counts(counts_df, tokenizer).withColumn(
            "stored", prefix_length_col
        )
    )
    for row in rows:
        text = row["text"] or ""
        expected_length = max(
            end for end, count in enumerate(row["prefix_tokens"]) if count <= budget
        )
        assert row["fitting_chars"] == row["stored"] == expected_length
        assert (row["fitting_tokens"], row["n_tokens"]) == tuple(
            row["prefix_tokens"][i] for i in (expected_length, len(text))
        )
    assert_extra_columns_preserved(rows)


def test_truncation_does_not_split_combining_sequences(spark):
    text = "un cafe\N{COMBINING ACUTE ACCENT} noir"
    counts_df = token_counts.prefix_counts(
        table(spark, [(1, text)], FIELDS), load_tokenizer(jobs.COUNTING_TOKENIZER)
    )
    prefixes = [text[: end + (end == 7)] for end in range(len(text) + 1)]
    assert counts_df.first().prefix_tokens == list(
        map(len, reference_token_ids(jobs.COUNTING_TOKENIZER, prefixes))
    )


def test_handles_empty_input(spark):
    tokenizer = load_tokenizer(jobs.ENCODING_TOKENIZER)
    empty_df = table(spark, [], FIELDS)
    assert (
        bpe.encode_and_decode(empty_df, tokenizer).collect()
        == token_counts.count_tokens(empty_df, tokenizer, 1).collect()
        == []
    )


def test_load_tokenizer_rejects_unsupported_normaliser(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.ENCODING_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalisers"):
        load_tokenizer("other.json", str(tmp_path))


def test_tokenization_jobs_match_reference(spark, small_dir):
    doc_ids, texts = zip(
        *collect_as_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        ),
        strict=True,
    )
    encoding_ids, counting_ids = (
        reference_token_ids(name, texts)
        for name in (jobs.ENCODING_TOKENIZER, jobs.COUNTING_TOKENIZER)
    )
    digests = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(b).hexdigest()
                for b in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
            ),
        )
        for doc_id, text, ids in zip(doc_ids, texts, encoding_ids, strict=True)
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, small_dir), digests)
    sizes = [
        (i, len(t.encode()), len(ids), len(ids) > 2048)
        for i, t, ids in zip(doc_ids, texts, counting_ids, strict=True)
    ]
    assert_same_rows(
        jobs.token_budgets(spark, small_dir).drop("fitting_chars", "fitting_tokens"),
        sizes,
    )
