"""Tests for substring deduplication and maximal repeats against brute-force implementations."""

import hashlib
import random
import re
import struct
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgauge.llm.anchors import LOCATION_FORMAT, find_shared_passages
from driftgauge.llm.queries import repeated_spans
from driftgauge.llm.repeats import (
    RepeatSearchConfig,
    strip_repeats_from_text,
    remove_repeats,
    repeat_groups,
)
from driftgauge.llm.suffix_array import Passage, maximal_repeats
from driftgauge.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    sample_rows,
)


def expected_repeat_removal(rows, min_length: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def removed(spark, rows, config=RepeatSearchConfig()) -> list[tuple]:
    result = remove_repeats(make_documents(spark, rows), config).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), row.kept) for row in result
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "x" * 49),
        (21, "y" + "x" * 50),
        (22, "start " + generate_text(60_000, 5)),
    ]
    assert removed(spark, rows) == expected_repeat_removal(rows)


def test_empty_table(spark):
    assert strip_repeats_from_text(make_documents(spark, [])).collect() == []


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(30, 1).replace("ü", "u")[:98]
    rows = [(1, "-" * 9 + text[:49]), (2, text[49:] + "-" * 9), (3, text)]
    assert [spans for _, spans, _ in removed(spark, rows)] == [[]] * 3


@pytest.mark.parametrize(
    "length, slice_places", [(50, 8192), (50, 3), (9, 5), (23, 8192)]
)
def test_overlapping_repeats_across_chunks_and_slices(
    spark, monkeypatch, length, slice_places
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0 if slice_places == 3 else 2**26)
    rng = random.Random(length)
    sources = [
        generate_text(60, 1),
        generate_text(1500, 2),
        "ab" * 90,
        "a" * 120,
        "".join(rng.choices("ab", k=400)),
    ]
    texts = [mutate_text(sources[0], 2, seed) for seed in range(25)] + [sources[1]] * 5
    for _ in range(120):
        source_offsets = [
            (source, rng.randrange(60)) for source in rng.choices(sources, k=3)
        ]
        texts.append(
            "".join(
                source[start : start + rng.randint(30, 130)]
                for source, start in source_offsets
            )
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert removed(
        spark, rows, RepeatSearchConfig(length, slice_places, chunk_bytes=3000)
    ) == expected_repeat_removal(rows, length)


def test_line_shared_by_all_documents_is_distributed_across_slices(spark):
    docs = make_documents(
        spark,
        [
            (i, f"{generate_text(9, i)} {generate_text(14, -1)} {i}")
            for i in range(2, 1502)
        ],
    )
    location_counts = defaultdict(int)
    for row in find_shared_passages(
        docs, 50, slice_places=100, chunk_bytes=2000
    ).collect():
        location_counts[row.anchor, row.slice] += len(row.places) // struct.calcsize(
            LOCATION_FORMAT
        )
    assert sum(location_counts.values()) >= 1500 and max(location_counts.values()) < 300


def test_infrequent_repeat_after_common_line_is_not_sliced(spark):
    docs = make_documents(
        spark,
        [
            (i, f"{generate_text(14, -1)} {generate_text(80, i % 100 + 2)}")
            for i in range(200)
        ],
    )
    passages = find_shared_passages(
        docs, 50, slice_places=20, chunk_bytes=2000
    ).collect()
    assert (
        max(len(row.text) for row in passages if row.slice)
        < len(generate_text(14, -1).encode()) + 50
    )


def test_group_covers_full_repeat_and_all_occurrences(spark):
    passage = generate_text(80, 1).replace("ü", "u")
    rows = [(i, "#" * i + f"{i}{passage}{i}") for i in range(6)]
    groups = repeat_groups(make_documents(spark, rows)).collect()
    assert len({row.repeat for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (i, i + 1, i + 1 + len(passage)) for i in range(6)
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=12).map(str.encode),
        st.integers(1, 2),
        max_size=4,
    )
)
def test_maximal_repeats_match_brute_force(copies):
    passages = [
        Passage(text, len(text) - 1, [None] * count) for text, count in copies.items()
    ]
    occurrences_by_substring = defaultdict(list)
    for i, (text, count) in enumerate(copies.items()):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                occurrences_by_substring[text[start:end]] += [
                    ((i, start), text[:start][-1:], text[end : end + 1])
                ] * count
    expected = []
    for substring, occurrences in occurrences_by_substring.items():
        starts, *contexts = map(set, zip(*occurrences))
        if len(occurrences) > 1 and all(
            len(context) > 1 or b"" in context for context in contexts
        ):
            expected.append((len(substring), sorted(starts)))
    assert sorted(
        (length, sorted(occurrences))
        for length, occurrences in maximal_repeats(passages, 2)
    ) == sorted(expected)


def test_stripping_repeats_preserves_valid_utf8_and_columns(spark):
    shared = "s" * 60
    docs = make_documents(
        spark,
        [(1, f"{shared}é"), (2, f"new {shared}è end"), (3, shared), (4, None), (5, "")],
    )
    result_df = strip_repeats_from_text(docs)
    assert result_df.columns == docs.columns
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: f"{shared}é",
        2: "new  end",
        4: None,
        5: "",
    }


def test_digests_of_sample_documents(spark, sample_tables):
    expected = []
    for doc_id, spans, kept_bytes in expected_repeat_removal(
        sample_rows(sample_tables)
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(repeated_spans(spark, sample_tables).collect()) == sorted(expected)
