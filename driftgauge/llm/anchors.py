"""Prune and partition the suffixes of a corpus for sorting, without missing any long repeated substring.

A *window* is a span of ``min_length`` bytes, and its *anchor* (minimizer) is its short substring with
the smallest hash. Identical windows have the same anchor, so the suffix array can be partitioned by
anchor. Consecutive windows that share an anchor form a *segment*. Aggregating over all segments
assigns each anchor one of three statuses, stored in the ``verdicts`` column:

- The anchor occurs once, so none of its windows is repeated.
- The anchor always has the same left context (its *lead*), starting one byte before its segment. A repeat
  can continue through the segment but cannot start in it, so its bytes only extend earlier suffixes.
- Otherwise a repeat may start in the segment. It begins a *passage*, which extends through subsequent
  segments of the second kind. Only suffixes that start in a passage's first segment are sorted.

The volume of shuffled text therefore scales with the amount of duplication, and only about one byte
position in sixteen is counted.
"""

import struct
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_type

from driftgauge.llm.arrays import lookup_sorted, lengths_to_offsets, run_starts
from driftgauge.llm.chunks import (
    LookupHandler,
    Batches,
    lookup_by_bucket,
    choose_bucket_count,
    combine_lists,
    partition_by_bucket,
    flatten_lists,
    with_chunk_id,
    unflatten_like,
    read_chunks,
    store_chunks,
)
from driftgauge.llm.frames import text_bytes, text_hash
from driftgauge.llm.hashing import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    mix64,
    sliding_uint64,
    span_hashes,
    sliding_argmin,
)
from driftgauge.llm.texts import byte_lengths
from driftgauge.sources.scratch import materialize_and_release

LOCATION_FORMAT = "<qqi"
"""Struct format of a passage location: ``doc_id``, ``text_hash`` and the offset of its first byte."""

PASSAGE = pa.struct(
    {
        "anchor": pa.int64(),
        "slice": pa.int32(),
        "text": pa.binary(),
        "starts": pa.int32(),
        "places": pa.binary(),
    }
)
"""Passage schema. ``slice`` is a salt that spreads a skewed anchor across several tasks, or 0 for other anchors."""

PASSAGE_SEGMENTS = 256
"""Maximum segments per passage (about 4 KB). All copies of a longer passage are split at the same point."""

# Any other status is the number of slices the anchor needs, negated if repeats can only continue through it.
_UNIQUE = 0
_MIXED = 0
_WINDOWS_PER_BATCH = 2**15


def find_shared_passages(
    docs: DataFrame, min_length: int, slice_places: int, chunk_bytes: int
) -> DataFrame:
    """Return ``PASSAGE`` rows for documents with a non-null id, with up to about ``slice_places`` locations per slice."""
    if min_length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    eligible_df = docs.where(
        col("doc_id").isNotNull() & (octet_length("text") >= min_length)
    )
    chunks_df = store_chunks(
        eligible_df.select("doc_id", text_hash(), text_bytes()), chunk_bytes
    )
    num_buckets = choose_bucket_count(docs.sparkSession, chunks_df.count())

    def count_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id, documents in read_chunks(batch):
                segments = _Segments.of(documents["text"], min_length)
                anchors, leads, counts = _aggregate_anchors(
                    segments.anchors(), segments.leads(), np.ones_like(segments.starts)
                )
                tags = anchors.astype(np.int32)
                leads = leads.view(np.int64)
                counts = counts.astype(np.int32)
                rows = partition_by_bucket(
                    num_buckets,
                    tags=(anchors, tags),
                    leads=(anchors, leads),
                    counts=(anchors, counts),
                )
                yield with_chunk_id(rows, chunk_id)

    def build_status_lookup(batches: Batches) -> LookupHandler:
        # Within a bucket, anchors are keyed by a 32-bit tag. Tag collisions can only produce extra passages.
        tags, leads, counts = combine_lists(
            batches, ["tags", "leads", "counts"], _aggregate_anchors, chunk_bytes
        )
        num_slices = -(-counts // slice_places)
        statuses = np.select(
            [counts == 1, leads != _MIXED], [_UNIQUE, -num_slices], num_slices
        ).astype(np.int32)
        return lambda query: {
            "verdicts": unflatten_like(
                query["tags"],
                lookup_sorted(tags, statuses, flatten_lists(query["tags"])),
            )
        }

    def extract_chunk_passages(
        chunk_row: pa.Table, lookup_results: pa.Table
    ) -> pa.Table:
        ((chunk_id, documents),) = read_chunks(chunk_row)
        segments = _Segments.of(documents["text"], min_length)
        statuses = flatten_lists(lookup_results.sort_by("bucket")["verdicts"])
        return pa.Table.from_struct_array(
            pa.array(
                _extract_passages(chunk_id, documents, segments, statuses), PASSAGE
            )
        )

    counts_df = chunks_df.mapInArrow(
        count_anchors,
        "bucket long, tags array<int>, leads array<long>, counts array<int>, chunk long",
    )
    statuses_df = materialize_and_release(
        lookup_by_bucket(counts_df, build_status_lookup, "verdicts array<int>")
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(statuses_df.groupBy("chunk"))
        .applyInArrow(extract_chunk_passages, from_arrow_type(PASSAGE))
    )


@dataclass(frozen=True)
class _Segments:
    """Segments of the texts in ``data``, each with a text index (``owners``), a window start range and an anchor offset."""

    data: bytes
    min_length: int
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> "_Segments":
        """Split texts into segments. Every text must be at least ``min_length`` bytes long."""
        data = b"".join(texts.to_pylist())
        text_starts = lengths_to_offsets(byte_lengths(texts))
        offsets = _anchor_offsets(data, min_length)
        window_ends = text_starts[1:] - min_length + 1
        is_boundary = np.concatenate([[True], offsets[1:] != offsets[:-1] - 1, [True]])
        is_boundary[text_starts[:-1]] = is_boundary[window_ends] = True
        bounds = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(text_starts, bounds[:-1], side="right") - 1
        in_text = bounds[:-1] < window_ends[text_indices]
        starts = bounds[:-1][in_text]
        return cls(
            data,
            min_length,
            text_starts,
            text_indices[in_text],
            starts,
            bounds[1:][in_text],
            starts + offsets[starts],
        )

    def anchors(self) -> np.ndarray:
        return span_hashes(
            self.data,
            self.anchor_starts,
            self.anchor_starts + _anchor_length(self.min_length),
        )

    def leads(self) -> np.ndarray:
        """Hash each anchor's left context. A text's first segment gets ``_MIXED``, since a repeat may always start there."""
        leads = span_hashes(
            self.data, np.maximum(self.starts - 1, 0), self.anchor_starts
        )
        return np.where(self.starts == self.text_starts[self.owners], _MIXED, leads)


def _anchor_length(min_length: int) -> int:
    """Return the anchor length in bytes. Longer anchors have fewer chance matches but produce more segments."""
    return max(8, min_length * 2 // 5)


def _anchor_offsets(data: bytes, min_length: int) -> np.ndarray:
    """Return the offset of each window's anchor relative to the start of the window."""
    anchor_length = _anchor_length(min_length)
    offset_batches = []
    for start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
        batch = data[start : start + _WINDOWS_PER_BATCH + min_length - 1]
        words64 = sliding_uint64(batch).copy()
        hashes = np.zeros(len(batch) - anchor_length + 1, dtype=np.uint64)
        for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
            hashes ^= words64[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        anchor_starts = sliding_argmin(hashes, min_length - anchor_length + 1)
        offset_batches.append(
            (anchor_starts - np.arange(len(anchor_starts))).astype(
                np.min_scalar_type(-min_length)
            )
        )
    return np.concatenate(offset_batches)


def _aggregate_anchors(
    anchors: np.ndarray, leads: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct anchors, each one's left-context hash (``_MIXED`` if it varies), and total counts."""
    order = np.argsort(anchors)
    starts = run_starts(anchors[order])
    leads = leads[order]
    same_context = np.minimum.reduceat(leads, starts) == np.maximum.reduceat(
        leads, starts
    )
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    return anchors[order[starts]], np.where(same_context, leads[starts], _MIXED), totals


def _extract_passages(
    chunk_id: int, documents: pa.RecordBatch, segments: _Segments, statuses: np.ndarray
) -> list[tuple]:
    """Return a chunk's distinct passages, given the statuses of its sorted distinct anchors."""
    anchors = segments.anchors()
    statuses = statuses[np.unique(anchors, return_inverse=True)[1]]
    segment_indices = np.arange(len(anchors))
    # Start a new passage where anchor frequency drops sharply (e.g. after a boilerplate line), so it needs fewer slices.
    is_continuation = (statuses < 0) & (-2 * statuses > np.abs(np.roll(statuses, 1)))
    head_indices = np.maximum.accumulate(np.where(is_continuation, 0, segment_indices))
    first_indices = np.flatnonzero(
        (segment_indices - head_indices) % PASSAGE_SEGMENTS == 0
    )
    last_indices = np.append(first_indices[1:], len(anchors)) - 1
    num_slices = np.abs(statuses[head_indices[first_indices]])
    first_indices = first_indices[num_slices > 0]
    last_indices = last_indices[num_slices > 0]
    num_slices = num_slices[num_slices > 0]

    text_indices = segments.owners[first_indices]
    starts = segments.starts[first_indices]
    columns = (
        anchors[first_indices].view(np.int64),
        np.where(
            num_slices > 1,
            1 + hash_to_bucket(mix64(np.array([chunk_id])), num_slices),
            0,
        ),
        starts,
        segments.ends[last_indices] + segments.min_length - 1,
        segments.ends[first_indices] - starts,
        documents["doc_id"].to_numpy()[text_indices],
        documents["text_hash"].to_numpy()[text_indices],
        starts - segments.text_starts[text_indices],
    )
    locations = defaultdict(list)
    for anchor, slice_id, start, end, num_windows, *location in zip(
        *(column.tolist() for column in columns)
    ):
        locations[anchor, slice_id, segments.data[start:end], num_windows].append(
            struct.pack(LOCATION_FORMAT, *location)
        )
    return [(*passage, b"".join(packed)) for passage, packed in locations.items()]
