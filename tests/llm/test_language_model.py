"""Tests for the Bloom filter language model against a reference implementation with exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from driftgauge.llm.bloom import LogFrequencyFilter, LogScale
from driftgauge.llm.language_model import (
    CONTEXT_PRIOR,
    CONTEXT_WEIGHT,
    fit_language_model,
    score_documents,
)
from driftgauge.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    sample_rows,
    split_on_whitespace,
)


def expected_scores(train_rows, rows, order: int = 2) -> list[tuple]:
    def extract_ngrams(text):
        tokens = [None, *split_on_whitespace(text), None]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in ends
        ]

    counts = Counter(
        ngram
        for _, text in train_rows
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    scale = LogScale(1.5)
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    quantized_counts = Counter(
        dict(zip(counts, scale.counts(scale.levels(list(counts.values())))))
    )
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    results = []
    for doc_id, text in rows:
        unigram_score, score, ngrams_by_token = 0, 0, extract_ngrams(text)
        for unigram, *higher_order_ngrams in ngrams_by_token:
            prob = (quantized_counts[unigram] + 0.1) / smoothed_total
            for ngram in higher_order_ngrams:
                weight = CONTEXT_WEIGHT / (quantized_counts[ngram[:-1]] + CONTEXT_PRIOR)
                prob = (
                    weight * quantized_counts[ngram]
                    + (1 - weight * quantized_counts[ngram[:-1]]) * prob
                )
            unigram_score = unigram_score + math.log10(
                (counts[unigram] + 0.1) / smoothed_total
            )
            score = score + math.log10(min(prob, 1))
        results.append(
            (
                doc_id,
                len(ngrams_by_token),
                sum(counts[unigram] > 0 for unigram, *_ in ngrams_by_token),
                unigram_score,
                score,
            )
        )
    return results


def assert_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:3]), row[3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-6, atol=1e-9
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_rows_with_filter_sized_to_avoid_false_positives(spark, order):
    train_rows = [
        *EDGE_CASE_ROWS[:9],
        *((20, generate_text(50, seed)) for seed in range(40)),
    ]
    model = fit_language_model(
        make_documents(spark, train_rows), order, bits_per_entry=4096, chunk_bytes=2000
    )
    scores = score_documents(
        make_documents(spark, EDGE_CASE_ROWS), model, chunk_bytes=500
    ).collect()
    assert_close(scores, expected_scores(train_rows, EDGE_CASE_ROWS, order))


def test_scores_do_not_depend_on_broadcast_limit(spark):
    docs = make_documents(
        spark, [(seed, generate_text(80, seed)) for seed in range(60)]
    )
    model = fit_language_model(docs.filter("doc_id < 40"), order=3)
    full_broadcast, partial_broadcast, no_broadcast = (
        sorted(
            score_documents(docs, model, broadcast_bytes, chunk_bytes=4000).collect()
        )
        for broadcast_bytes in (2**26, 3 * model.largest_shard_bytes, 0)
    )
    assert full_broadcast == partial_broadcast == no_broadcast


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df)
    assert score_documents(empty_df, model).collect() == []
    assert score_documents(
        make_documents(spark, [(1, "new words")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0)]


def test_held_out_text_scores_higher_in_original_word_order(spark):
    rng = random.Random(1)
    sentences = [generate_text(8, seed) for seed in range(30)]
    *train_texts, held_out_text = (
        " ".join(rng.choices(sentences, k=12)) for _ in range(60)
    )
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 96))
    model = fit_language_model(make_documents(spark, list(enumerate(train_texts))))
    original, shuffled = sorted(
        score_documents(
            make_documents(spark, [(1, held_out_text), (2, shuffled_text)]), model
        ).collect()
    )
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)
    assert original.score > original.unigram_score > shuffled.score


def test_filter_never_undercounts_and_rarely_overcounts():
    tags = np.arange(100_000, dtype=np.uint32)
    levels = np.arange(100_000) % 4
    bloom = LogFrequencyFilter.of_shards(
        [LogFrequencyFilter.build_shard(tags, levels, 10)]
    )
    level_errors = bloom.levels(np.zeros(len(tags), dtype=int), tags, 100) - levels
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.025


def test_scores_on_sample_documents(spark, sample_tables):
    rows = sorted(sample_rows(sample_tables))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    expected = expected_scores(train_rows, rows)
    actual = sorted(language_model_scores(spark, sample_tables).collect())
    exact_fields = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    ]
    assert_close(exact_fields, [row[:4] for row in expected])
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(not row.held_out for row in actual) == len(train_rows)
    assert sum(row.score for row in actual) == pytest.approx(
        sum(row[4] for row in expected), rel=0.01
    )
