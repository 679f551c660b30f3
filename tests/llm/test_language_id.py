"""Tests for language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from driftgauge.llm import language_id
from driftgauge.llm.language_id import fit_profiles, identify_languages
from driftgauge.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sample_rows,
)

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "forth": "abc def",
    "back": "cba fed",
    "cyrillic": "да но ми",
    "han": "日 本 語 学",
}


def make_labelled_texts(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(50, seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    return fit_profiles(
        make_labelled_texts(
            spark, [*rows, (None, "no label"), ("digits", "123"), ("nothing", None)]
        )
    )


def test_distinguishes_languages_by_letter_order_and_script(spark, profiles):
    assert profiles.languages == sorted(SYLLABLES)
    held_out_df = make_labelled_texts(
        spark,
        [
            (lang, generate_text(5, 99, syllables).upper())
            for lang, syllables in SYLLABLES.items()
        ],
    )
    rows = identify_languages(held_out_df, profiles).collect()
    assert all(row.lang_pred == row.lang and row.lang_score > 0.3 for row in rows)


def test_long_text_is_not_truncated(spark, profiles):
    text = "abc" + " 1" * 200_000 + generate_text(30, 7, SYLLABLES["back"])
    assert (
        identify_languages(make_documents(spark, [(1, text)]), profiles)
        .first()
        .lang_pred
        == "back"
    )


def test_only_edge_case_rows_without_letters_are_undetermined(spark, profiles):
    rows = identify_languages(make_documents(spark, EDGE_CASE_ROWS), profiles).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(EDGE_CASE_ROWS)
    undetermined = {
        row.doc_id: row.lang_score for row in rows if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([1, 2, 3, 11, None], 0)
    assert len({(row.text, row.lang_pred, row.lang_score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_ties_are_broken_alphabetically(spark):
    docs = make_labelled_texts(spark, [("b", "same"), ("a", "same")])
    assert {
        row.lang_pred for row in identify_languages(docs, fit_profiles(docs)).collect()
    } == {"a"}


def test_empty_tables(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
    empty_profiles = fit_profiles(make_labelled_texts(spark, []))
    assert (
        identify_languages(make_documents(spark, [(1, "text")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct values"):
        fit_profiles(make_labelled_texts(spark, [("a", "one"), ("b", "two")]))


def test_held_out_accuracy_on_sample_documents(spark, sample_tables):
    languages = dict(sample_rows(sample_tables, columns=["doc_id", "lang"]))
    rows = document_languages(spark, sample_tables).filter(col("held_out")).collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) >= 0.98
