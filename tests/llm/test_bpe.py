"""Tests that the backtracking BPE encoder matches tiktoken and round-trips losslessly."""

import hashlib
import os
import struct
import time
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgauge.llm import bpe
from driftgauge.llm.queries import load_default_ranks, token_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, sample_rows


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def agrees(request):
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], request.param))
    encoder = bpe.Encoder(ranks)
    reference_encode = reference_encoder(ranks)
    return lambda text: encoder.encode([text.encode()]).to_pylist() == [
        reference_encode(text)
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.one_of(
        st.text(),
        st.text("ab .=-0'sé\n\t\x1c\x85 ", max_size=80),
        st.text("thein", max_size=60),
    )
)
def test_matches_tiktoken_on_arbitrary_text(agrees, text):
    assert agrees(text)


def test_matches_tiktoken_on_assigned_code_points(agrees):
    """The two regex engines use different Unicode versions, so they may disagree on characters newer than Python's."""
    code_points = [
        cp for cp in range(0x40000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    for start in range(0, len(code_points), 4096):
        assert agrees(
            "".join(f"{chr(cp)}'s " for cp in code_points[start : start + 4096])
        ), hex(code_points[start])


@pytest.mark.parametrize(
    "unit", ["a", "=", "0", " ", "\n", "ab", "-=", "é", "<|endoftext|>"]
)
def test_matches_tiktoken_on_repeated_text_with_tied_merges(agrees, unit):
    assert all(agrees(unit * count) for count in [*range(140), 3001])


def test_encodes_long_pretoken_in_linear_time():
    encoder = bpe.Encoder(load_default_ranks())
    start_time = time.process_time()
    assert len(encoder.encode([b"a" * 1_000_000]).values) == 250_000
    assert time.process_time() - start_time < 20


def test_edge_case_rows_round_trip(spark):
    ranks = load_default_ranks()
    reference_encode = reference_encoder(ranks)
    result = bpe.decode(bpe.encode(make_documents(spark, EDGE_CASE_ROWS), ranks), ranks)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        result.select("doc_id", "token_ids", "decoded", "score").collect()
    ) == sort_rows(expected)


def test_unknown_ids_decode_to_null(spark):
    ids = spark.createDataFrame(
        [(None,), ([64, None],), ([-1],), ([60_000],), ([],), ([64],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids, load_default_ranks()).collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]


def test_invalid_utf8_does_not_round_trip(spark):
    # The invalid UTF-8 sequence is synthetic test data.
    docs = spark.sql(
        "SELECT cast(unhex(code) AS string) AS text FROM VALUES ('61'), ('61FF') AS t(code)"
    )
    assert bpe.encode_and_verify(docs, load_default_ranks()).select(
        "round_trips"
    ).collect() == [(True,), (False,)]


def test_empty_table(spark):
    assert (
        bpe.encode_and_decode(make_documents(spark, []), load_default_ranks()).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    for ranks in ({b"a": 0}, single_bytes | {b"abc": 256}):
        with pytest.raises(ValueError):
            bpe.Encoder(ranks)


def test_sample_document_digests_match_reference(spark, sample_tables):
    reference_encode = reference_encoder(load_default_ranks())
    expected = []
    for doc_id, text in sample_rows(sample_tables):
        ids = reference_encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(token_round_trip(spark, sample_tables).collect()) == sorted(expected)
