"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from driftgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from driftgauge.llm.shingles import min_max_signatures
from driftgauge.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    split_on_whitespace,
)


def expected_duplicate_groups(rows, shingle_size: int = 5) -> list[tuple]:
    shingle_sets = []
    for doc_id, words in ((doc_id, split_on_whitespace(text)) for doc_id, text in rows):
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            left_set
            and None not in (left_id, right_id)
            and 100 * len(left_set & right_set) >= 80 * len(left_set | right_set)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def collect_duplicate_groups(spark, rows, config=SimilarityConfig()) -> list[tuple]:
    return sort_rows(
        near_duplicate_groups(make_documents(spark, rows), config)
        .drop("text_hash")
        .collect()
    )


def test_edge_case_rows(spark):
    assert collect_duplicate_groups(spark, EDGE_CASE_ROWS) == expected_duplicate_groups(
        EDGE_CASE_ROWS
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(num_shingles: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (5, make_text(100, "a")),
        (3, make_text(80, "a")),
        (1, make_text(64, "a")),
        (6, make_text(100, "b")),
        (2, make_text(79, "b")),
    ]
    assert [component for *_, component in collect_duplicate_groups(spark, rows)] == [
        1,
        2,
        1,
        1,
        6,
    ]


@pytest.mark.parametrize(
    "block_shingles, broadcast_bytes", [(2**15, 2**26), (150, 2**26), (1000, 0)]
)
def test_finds_all_matches_in_skewed_buckets(
    spark, monkeypatch, block_shingles, broadcast_bytes
):
    """Clusters just below the similarity threshold share buckets, but only pairs within a cluster match."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    base_text = generate_text(150, 1)
    boilerplate = generate_text(60, 2)
    texts = [mutate_text(base_text, 5 - i % 5, i) for i in range(60)] + [base_text] * 40
    for i in range(30):
        cluster_text = f"{boilerplate} {generate_text(12, 100 + i)}"
        texts += [cluster_text, f"{cluster_text} more"]
    rows = list(enumerate(texts))
    expected = expected_duplicate_groups(rows)
    assert 31 < len({component for *_, component in expected}) < 70
    assert (
        collect_duplicate_groups(
            spark, rows, SimilarityConfig(block_shingles=block_shingles)
        )
        == expected
    )


def test_finds_matches_that_only_share_a_split_bucket(spark):
    """With two single-value bands, most pairs collide only in buckets derived from their boilerplate."""
    texts = [
        f"{generate_text(80, 2)} {generate_text(14, i // 2)} end{i}" for i in range(40)
    ]
    rows = list(enumerate(texts))
    config = SimilarityConfig(bands=2, band_values=1, block_shingles=200)
    assert collect_duplicate_groups(spark, rows, config) == expected_duplicate_groups(
        rows
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**64, size=(300, 100), dtype=np.uint64)
    matches = min_max_signatures(list(hashes[:, :90]), 64) == min_max_signatures(
        list(hashes[:, 10:]), 64
    )
    assert (matches[:, :64].mean(), matches[:, 64:].mean()) == pytest.approx(
        (0.8, 0.8), abs=0.01
    )
    assert matches.mean(axis=1).var() < 1.2 * 0.8 * 0.2 / 128


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (5, 12, 2**62)
    ]
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
