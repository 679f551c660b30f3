"""Tests for winnowing-based decontamination against a brute-force search of every window."""

import random

import pytest

from driftgauge.llm import decontamination
from driftgauge.llm.decontamination import drop_contaminated, find_contamination
from driftgauge.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    split_plain_words,
    generate_text,
)


def expected_contamination(rows, items) -> list[tuple]:
    item_ids_by_window = {}
    for item_id, words in (
        (item_id, split_plain_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, words in ((doc_id, split_plain_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids - {None}),
            )
        )
    return sort_rows(results)


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_contamination(spark, rows, items, **options) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in find_contamination(
            make_documents(spark, rows), make_benchmark(spark, items), **options
        ).collect()
    )


def test_edge_case_rows_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "ONE!"),
        (4, generate_text(12, 1)),
        (4, generate_text(12, 1)),
        (5, generate_text(10, 1)),
        (None, "42"),
    ]
    items += [(6, generate_text(60_000, 5)[-200:]), (6, generate_text(9, 2))]
    assert collect_contamination(
        spark, EDGE_CASE_ROWS, items
    ) == expected_contamination(EDGE_CASE_ROWS, items)


def test_ten_shared_words_match_but_nine_do_not(spark):
    item_words = [f"w{i}" for i in range(30)]
    rows = [
        (size, f"a b {', '.join(item_words[start : start + size]).upper()} c")
        for size in (9, 10)
        for start in range(21)
    ]
    assert {
        (size, n_hit)
        for size, _, n_hit, _, _ in collect_contamination(
            spark, rows, [(1, " ".join(item_words))]
        )
    } == {(9, 0), (10, 10)}


@pytest.mark.parametrize(
    "gram, oversized", [(7, False), (2, False), (10, False), (7, True)]
)
def test_repetitive_texts_with_tied_hashes(spark, monkeypatch, gram, oversized):
    if oversized:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rng = random.Random(gram)
    rows = [
        (i, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(40)))) for i in range(80)
    ]
    items = [(i, " ".join(rng.choices("ab", [3, 1], k=6 + i))) for i in range(12)]
    assert collect_contamination(
        spark, rows, items, gram=gram
    ) == expected_contamination(rows, items)


def test_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, "an item")]) == []
    assert collect_contamination(spark, [(1, "a text")], []) == [(1, 2, 0, [], [])]


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs,
        make_benchmark(spark, [(1, generate_text(15, 1)), (2, generate_text(15, 3))]),
    )
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(40, 1), generate_text(40, 3))
    ]
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)
