"""Tests for language identification on held-out texts. The toy languages used here are synthetic."""

import pytest

from skyledger.llm import jobs, language
from skyledger.sources.dataset import read_table
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support import assert_same_rows, collect_as_dicts

FIELDS = "lang string, text string"
SYLLABLES = {
    "aa": "ta ke mi ro su na pe lo",
    "bb": "sch ung keit ver ach ber ö",
    "cc": "ка ло ми ру ста не",
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(seed, 5 + 3 * seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(90)
    ]
    # Add a second script for one language, unusable rows, a mislabelled row, and duplicates making up a third of the data.
    examples += [
        ("aa", generate_text(seed, 80, "τα κε μι ρο συ")) for seed in range(40)
    ]
    examples += [
        ("aa", None),
        ("zz", "123"),
        (None, "qqq www"),
        ("cc", generate_text(1, 50, SYLLABLES["bb"])),
    ]
    examples += [("bb", generate_text(7, 60, SYLLABLES["bb"]))] * 160
    return language.fit_language_model(
        table(spark, examples, FIELDS), examples_per_language=100
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    texts = [
        (lang, generate_text(999, num_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for num_words in (2, 60, 60, 100_000)
    ]
    texts += [
        ("aa", generate_text(999, 30, "τα κε μι ρο συ")),
        ("bb", generate_text(998, 30, SYLLABLES["bb"]).upper()),
    ]
    rows = collect_as_dicts(language.classify(table(spark, texts, FIELDS), model))
    assert (
        len(rows) == len(texts)
        and set(model.languages) == set(SYLLABLES)
        and len(model.languages) > 6
    )
    assert all(
        row["lang_pred"] == row["lang"]
        and 0 < row["score"] <= 1
        and not row["rejected"]
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_rejects_unknown_languages_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    unknown_texts = [
        generate_text(1, 50, "中 文 字"),
        generate_text(1, 50, "xy qw zz jf"),
    ]
    non_alpha_texts = [None, "", " ", "12 + 3!"]
    docs_df = table(
        spark, [(None, text) for text in unknown_texts + non_alpha_texts], FIELDS
    )
    for row in collect_as_dicts(language.classify(docs_df, model)):
        assert row["rejected"] and row["lang_pred"] in (
            SYLLABLES if row["text"] in unknown_texts else ["und"]
        )
    assert language.drop_rejected(docs_df, model).collect() == []


def test_centroids_are_robust_to_label_noise(spark):
    examples = [
        ("aa" if seed % 10 else "bb", generate_text(seed, 40, SYLLABLES["aa"]))
        for seed in range(400)
    ]
    examples += [("bb", generate_text(seed, 40, SYLLABLES["bb"])) for seed in range(80)]
    held_out_df = table(
        spark,
        [
            (None, generate_text(seed, 40, SYLLABLES["aa"]))
            for seed in range(1000, 1300)
        ],
        FIELDS,
    )
    predictions_df = language.classify(
        held_out_df, language.fit_language_model(table(spark, examples, FIELDS))
    )
    assert_same_rows(predictions_df.select("lang_pred").distinct(), [("aa",)])


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.fit_language_model(table(spark, [], FIELDS))
    predictions_df = language.classify(
        table(spark, [(None, "words")], FIELDS), empty_model
    )
    assert_same_rows(
        predictions_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    rows = collect_as_dicts(
        jobs.language_predictions(spark, medium_dir).join(docs_df, "doc_id")
    )
    held_out = [
        row for row in rows if row["held_out"] and any(map(str.isalpha, row["text"]))
    ]
    assert 0.25 < len(held_out) / len(rows) < 0.4
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert not any(row["rejected"] for row in rows if row["quality"] == 1)
