"""Tests for the quality classifier's gradients, attention weights and accuracy on held-out documents."""

from dataclasses import replace

import numpy as np
import pytest

from driftgauge.llm.attention import AttentionNetwork
from driftgauge.llm.quality import (
    PASSAGE_WORDS,
    drop_low_quality,
    fit_quality_model,
    passage_features,
    score_quality,
)
from driftgauge.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sample_rows,
)


def text_with_junk(seed: int, num_passages: int, junk_index: int | None) -> str:
    # The low-quality text is synthetic.
    passages = [
        generate_text(PASSAGE_WORDS, 1000 * seed + i) for i in range(num_passages)
    ]
    return " ".join(
        passage.replace(" ", "$$$ ") if i == junk_index else passage
        for i, passage in enumerate(passages)
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + seed, text_with_junk(seed, 7, seed % 7 if seed % 2 else None))
        for seed in range(80)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [
        (1, 0),
        (7, 1),
        (7, 1),
        (8, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents(spark, rows + EDGE_CASE_ROWS), make_labels(spark, labels)
    )


def test_attention_detects_single_junk_passage_at_end_of_longer_text(spark, model):
    docs = make_documents(
        spark, [(1, text_with_junk(500, 20, None)), (2, text_with_junk(500, 20, 19))]
    )
    clean, corrupted = sorted(score_quality(docs, model).collect())
    assert clean.quality_score > 0.5 > corrupted.quality_score
    assert (
        sum(corrupted.attention) == pytest.approx(1) and corrupted.attention[19] > 0.5
    )
    assert (
        drop_low_quality(docs, model).collect() == docs.filter("doc_id = 1").collect()
    )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = score_quality(make_documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(EDGE_CASE_ROWS)
    for row in rows:
        (expected_score,) = model.forward(
            *passage_features([(row.text or "").encode()])
        ).scores
        assert 0 <= row.quality_score <= 1 and row.quality_score == pytest.approx(
            expected_score, abs=1e-8
        )


@pytest.mark.parametrize(
    "rows, bounds",
    [
        ([], {}),
        (EDGE_CASE_ROWS, {"max_documents": 0}),
        (EDGE_CASE_ROWS, {"max_bytes": 10}),
    ],
)
def test_empty_training_sample_gives_neutral_scores(spark, rows, bounds):
    docs = make_documents(spark, rows)
    model = fit_quality_model(docs, make_labels(spark, [(7, 1), (10, 0)]), **bounds)
    assert [row.quality_score for row in score_quality(docs, model).collect()] == [
        0.5
    ] * len(rows)


def test_training_sample_ignores_duplicate_rows(spark):
    rows = [(1, generate_text(20, 1)), (2, "made-up junk !!!")]
    labels = make_labels(spark, [(1, 1), (2, 0)])
    baseline, with_duplicates = (
        fit_quality_model(make_documents(spark, rows + rows[:1] * copies), labels)
        for copies in (0, 50)
    )
    assert np.array_equal(baseline.weights["output"], with_duplicates.weights["output"])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 0.5])
    network = AttentionNetwork.fit(features[:0], sizes[:0], labels[:0])
    for weight in network.weights.values():
        weight += rng.normal(scale=0.3, size=weight.shape)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = replace(
            network, weights=network.weights | {name: network.weights[name] + delta}
        )
        scores = perturbed.forward(features, sizes).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradients(features, sizes, labels).items():
        step = rng.normal(scale=1e-6, size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_on_sample_documents(spark, sample_tables):
    labels = dict(sample_rows(sample_tables, "labels", ["doc_id", "quality"]))
    rows = [
        row
        for row in quality_scores(spark, sample_tables).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= 0.95
        )
