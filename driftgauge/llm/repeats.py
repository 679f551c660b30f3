"""Exact substring deduplication with a distributed suffix array.

``anchors`` partitions the suffixes at which a repeat may start, so that those with a long common
prefix go to the same task. Each task builds its part of the array and scans it for maximal repeats.

A passage shared by very many documents would overload one task, so it is searched in slices. Each
slice emits the earliest location of each of its windows, and a second pass compares those.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size
from pyspark.sql.pandas.types import from_arrow_type

from driftgauge.llm.anchors import PASSAGE, LOCATION_FORMAT, find_shared_passages
from driftgauge.llm.chunks import CHUNK_BYTES
from driftgauge.llm.frames import (
    map_groups,
    merge_spans,
    text_bytes,
    unique_column_name,
    join_findings,
)
from driftgauge.llm.suffix_array import Passage, Repeat, maximal_repeats
from driftgauge.llm.texts import block_bounds, byte_lengths
from driftgauge.sources.scratch import materialize_and_release

_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "start": pa.int32(),
    "end": pa.int32(),
}


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in bytes, plus two limits on task memory that do not affect what is removed."""

    min_length: int = 50
    slice_places: int = 2048
    chunk_bytes: int = CHUNK_BYTES


def repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every occurrence of each maximal repeat as ``repeat, doc_id, start, end``, with offsets in bytes.

    ``repeat`` is a digest of the repeated bytes. A repeat is reported in overlapping segments if another
    starts within it, if it exceeds about 4 KB, or if it is too frequent for one slice. Repeats may occur
    within one document but never cross document boundaries. Rows with a null id or text are ignored.
    """
    occurrences = _search_repeats(
        docs,
        config,
        _iter_occurrences,
        pa.struct({"repeat": pa.string(), **_SPAN_FIELDS}),
    )
    return occurrences.drop("text_hash").distinct()


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Deduplicate substrings across documents, adding or replacing the ``removed`` and ``kept`` columns.

    A byte is removed if a substring of ``min_length`` bytes that covers it also occurs in a document
    with a smaller id. Matching uses the full input texts. ``removed`` holds the maximal removed spans as
    ``start, end`` byte offsets. ``kept`` holds the remaining bytes, which may begin or end mid-character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching.
    """
    return _with_removed_spans(docs, config, "removed").withColumn(
        "kept", _remaining_content("removed", _kept_bytes, pa.binary())
    )


def strip_repeats_from_text(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Replace ``text`` with the content that ``remove_repeats`` keeps, leaving all other columns unchanged.

    Partially removed characters are dropped entirely. Documents whose whole text is removed are
    filtered out, while those that were already null or empty are preserved.
    """
    spans_col = unique_column_name(docs, "removed")
    deduplicated = _with_removed_spans(docs, config, spans_col).withColumn(
        "text", _remaining_content(spans_col, _kept_text, pa.string())
    )
    return deduplicated.where((size(spans_col) == 0) | (col("text") != "")).drop(
        spans_col
    )


def _with_removed_spans(
    docs: DataFrame, config: RepeatSearchConfig, spans_col: str
) -> DataFrame:
    spans = merge_spans(
        _search_repeats(
            docs, config, _iter_duplicate_occurrences, pa.struct(_SPAN_FIELDS)
        )
    )
    docs_with_spans = join_findings(
        docs, spans.withColumnRenamed("spans", spans_col), spans_col
    )
    return docs_with_spans.withColumn(spans_col, coalesce(spans_col, array()))


def _remaining_content(
    spans_col: str,
    strip_fn: Callable[[bytes | None, list[dict]], bytes | str | None],
    return_type: pa.DataType,
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def strip_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for start, end in block_bounds(byte_lengths(texts)):
                yield pa.array(
                    map(
                        strip_fn,
                        texts[start:end].to_pylist(),
                        spans[start:end].to_pylist(),
                    ),
                    return_type,
                )

    # Mark the UDF nondeterministic so Spark does not run it a second time to evaluate a filter on the result.
    return strip_spans.asNondeterministic()(text_bytes(), spans_col)


def _search_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig,
    emit_rows: Callable[[list[Passage], Iterable[Repeat]], Iterable[tuple]],
    output_schema: pa.StructType,
) -> DataFrame:
    """Find the maximal repeats in each partition of the suffix array and convert them to rows with ``emit_rows``."""

    def search_within_slice(rows: list[tuple]) -> Iterator[tuple]:
        passages = _merge_duplicate_passages(rows)
        for occurrence in emit_rows(
            passages, maximal_repeats(passages, config.min_length)
        ):
            yield occurrence, None
        *_, is_sliced = rows[0]
        if is_sliced:
            for window in _earliest_windows(passages, config.min_length):
                yield None, window

    def search_across_slices(rows: list[tuple]) -> Iterable[tuple]:
        if len(rows) == 1:
            return ()
        passages = _merge_duplicate_passages(rows)
        return emit_rows(passages, maximal_repeats(passages, config.min_length))

    group_keys = ["anchor", "slice"]
    first_pass_schema = pa.struct({"found": output_schema, "earliest": PASSAGE})
    passages = find_shared_passages(
        docs, config.min_length, config.slice_places, config.chunk_bytes
    )
    passages = passages.withColumn("is_sliced", col("slice") > 0)
    first_pass = materialize_and_release(
        map_groups(passages, group_keys, search_within_slice, first_pass_schema)
    )
    occurrences, earliest_windows = (
        first_pass.where(col(name).isNotNull()).select(f"{name}.*")
        for name in first_pass_schema.names
    )
    return occurrences.union(
        map_groups(earliest_windows, group_keys, search_across_slices, output_schema)
    )


def _merge_duplicate_passages(rows: list[tuple]) -> list[Passage]:
    """Merge identical passages from different chunks, sorting their locations by document id."""
    locations_by_passage = defaultdict(list)
    for text, num_suffixes, packed_locations, *_ in rows:
        locations_by_passage[text, num_suffixes] += struct.iter_unpack(
            LOCATION_FORMAT, packed_locations
        )
    return [
        Passage(text, num_suffixes, sorted(locations))
        for (text, num_suffixes), locations in locations_by_passage.items()
    ]


def _earliest_windows(passages: list[Passage], length: int) -> Iterator[tuple]:
    """Yield each distinct window as a ``PASSAGE`` row, with its locations in the earliest document containing it."""
    first_seen = {}
    for text, _, locations in sorted(passages, key=_earliest_id):
        earliest_locations = [
            location for location in locations if location[0] == locations[0][0]
        ]
        for offset in range(len(text) - length + 1):
            window = text[offset : offset + length]
            window_hash = xxhash.xxh3_128_intdigest(window)
            if first_seen.setdefault(window_hash, locations[0][0]) == locations[0][0]:
                packed_locations = b"".join(
                    struct.pack(LOCATION_FORMAT, *doc_key, start + offset)
                    for *doc_key, start in earliest_locations
                )
                yield window_hash >> 65, 0, window, 1, packed_locations


def _earliest_id(passage: Passage) -> int:
    return passage.places[0][0]


def _iter_occurrences(
    passages: list[Passage], repeats: Iterable[Repeat]
) -> Iterator[tuple]:
    for length, occurrences in repeats:
        passage_idx, offset = occurrences[0]
        digest = xxhash.xxh3_128_hexdigest(
            passages[passage_idx].text[offset : offset + length]
        )
        for passage_idx, offset in occurrences:
            for doc_id, text_hash, start in passages[passage_idx].places:
                yield digest, doc_id, text_hash, start + offset, start + offset + length


def _iter_duplicate_occurrences(
    passages: list[Passage], repeats: Iterable[Repeat]
) -> Iterator[tuple]:
    """Yield the occurrences outside each repeat's earliest document, skipping those contained in another occurrence."""
    earliest_ids = list(map(_earliest_id, passages))
    spans_by_passage = defaultdict(list)
    for length, occurrences in repeats:
        earliest_id = min(earliest_ids[passage_idx] for passage_idx, _ in occurrences)
        for passage_idx, offset in occurrences:
            spans_by_passage[passage_idx].append((offset, offset + length, earliest_id))

    for passage_idx, spans in spans_by_passage.items():
        spans.sort(key=lambda span: (span[0], -span[1]))
        for doc_id, text_hash, start in passages[passage_idx].places:
            max_end = 0
            for offset, end, earliest_id in spans:
                if end > max_end and earliest_id < doc_id:
                    max_end = end
                    yield doc_id, text_hash, start + offset, start + end


def _kept_parts(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return (text[start:end] for start, end in zip(starts, ends))


def _kept_bytes(text: bytes | None, spans: list[dict]) -> bytes:
    return b"".join(_kept_parts(text or b"", spans))


def _kept_text(text: bytes | None, spans: list[dict]) -> str | None:
    return (
        None
        if text is None
        else "".join(part.decode(errors="ignore") for part in _kept_parts(text, spans))
    )
