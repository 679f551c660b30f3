"""Benchmark contamination detection in training texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum word n-gram hash in each window is selected as its *fingerprint*. Identical windows select
the same one, so every shared window is guaranteed to produce a matching fingerprint. Document
fingerprints are joined with benchmark fingerprints, and each match is extended word by word.

A bounded-size Bloom filter drops most document fingerprints before the join. A larger benchmark
only raises its false positive rate; there are no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)

from driftgauge.llm.arrays import lengths_to_offsets, run_starts
from driftgauge.llm.bloom import key_bitmasks, may_contain
from driftgauge.llm.frames import (
    merge_spans,
    text_hash,
    total_span_length,
    unique_column_name,
    join_findings,
    with_text_fields,
)
from driftgauge.llm.hashing import hash_to_bucket, ngram_hashes, mix64, sliding_argmin
from driftgauge.llm.texts import ALPHANUMERIC, Words
from driftgauge.operators.joins import SizedFrame, lookup_join, measure_frame
from driftgauge.sources.scratch import materialize, materialize_and_release

MAX_FILTER_CELLS = 2**22
"""The Bloom filter uses eight bytes per benchmark fingerprint, capped at 32 MB."""

_WORD_HASHES_TYPE = pa.list_(pa.int64())
_FINGERPRINT_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "span": pa.int64(),
        "word": pa.int64(),
        "before": _WORD_HASHES_TYPE,
        "onward": _WORD_HASHES_TYPE,
    }
)
_FINGERPRINT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "prints": pa.list_(_FINGERPRINT_TYPE)}
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return ``doc_id, text_hash, n_words, n_hit, spans, item_ids`` for each document row; other columns are ignored.

    A word matches if it is part of ``window`` consecutive words that also occur in one ``item_id, text``
    benchmark row, or part of a full occurrence of a shorter item. ``spans`` holds the maximal runs of matched
    words as ``start, end``, and ``item_ids`` the sorted distinct items. ``gram`` only affects performance.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never
    truncated. A null or empty text has no words and never matches on either side. An item with a null id
    can match but is not listed. Each row is evaluated on its own text, regardless of its id.
    """
    if window < 1 or gram < 1:
        raise ValueError("A window and a gram have at least one word.")

    def fingerprint_items(texts: list[bytes]) -> dict:
        words = Words.of(texts, ALPHANUMERIC)
        item_window_sizes = np.minimum(words.counts, window)
        return _compute_fingerprints(
            words,
            [
                (size, item_window_sizes == size)
                for size in set(item_window_sizes.tolist()) - {0}
            ],
            gram,
        )

    items = with_text_fields(
        benchmark.select("item_id", "text").distinct(),
        fingerprint_items,
        _FINGERPRINT_SCHEMA,
    )
    items = items.select("item_id", inline("prints")).drop("word")
    items = measure_frame(
        items.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    window_sizes = [size for (size,) in items.frame.select("span").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def fingerprint_documents(texts: list[bytes]) -> dict:
        all_texts_mask = np.ones(len(texts), dtype=bool)
        return _compute_fingerprints(
            Words.of(texts, ALPHANUMERIC),
            [(size, all_texts_mask) for size in window_sizes],
            gram,
            bloom_filter.value,
        )

    fingerprinted = with_text_fields(
        docs.select("doc_id", "text"), fingerprint_documents, _FINGERPRINT_SCHEMA
    )
    fingerprinted = materialize(
        fingerprinted.select(
            struct("doc_id", text_hash()).alias("document"), *_FINGERPRINT_SCHEMA.names
        )
    )
    matches = materialize_and_release(
        _extend_matches(fingerprinted.select("document", inline("prints")), items)
    )
    merged_spans = merge_spans(matches.select("document.*", "start", "end"))
    matched_items = matches.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    findings = measure_frame(
        merged_spans.select(
            struct("doc_id", "text_hash").alias("document"), "spans"
        ).join(matched_items, "document")
    )
    return lookup_join(
        fingerprinted.drop("prints"), findings, ["document"], "left"
    ).select(
        "document.*",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which ``find_contamination`` matches any word, preserving all columns."""
    hit_col = unique_column_name(docs, "hit")
    contaminated = (
        find_contamination(docs, benchmark, window)
        .withColumn(hit_col, col("n_hit") > 0)
        .filter(col(hit_col))
    )
    return (
        join_findings(docs, contaminated, hit_col)
        .filter(col(hit_col).isNull())
        .drop(hit_col)
    )


def _compute_fingerprints(
    words: Words,
    window_masks: Sequence[tuple[int, np.ndarray]],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> dict:
    """Compute the ``_FINGERPRINT_SCHEMA`` columns, given pairs of a window size and a mask of texts to winnow.

    Each fingerprint carries the hashes of the words that a window containing it can cover: those ``before``
    it, nearest first, and those from it ``onward``. Positions outside the text are null.
    """
    hashes = words.hashes()
    word_to_text = np.arange(len(words.counts)).repeat(words.counts)

    def gather_context(positions: np.ndarray, deltas: np.ndarray) -> pa.ListArray:
        indices = positions[:, None] + deltas
        text_indices = word_to_text[positions, None]
        out_of_bounds = (indices < words.offsets[text_indices]) | (
            indices >= words.offsets[text_indices + 1]
        )
        values = pa.array(
            hashes.take(indices.ravel(), mode="clip").view(np.int64),
            mask=out_of_bounds.ravel(),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * len(deltas), values
        )

    fingerprint_parts = [pa.array([], _FINGERPRINT_TYPE)]
    text_index_parts = [word_to_text[:0]]
    for window_size, text_mask in window_masks:
        ngram_size = min(gram, window_size)
        ngrams = ngram_hashes(hashes, ngram_size)
        positions = sliding_argmin(ngrams, window_size - ngram_size + 1)
        text_indices = word_to_text[: len(positions)]
        positions = positions[
            (text_indices == word_to_text[window_size - 1 :]) & text_mask[text_indices]
        ]
        positions = positions[run_starts(positions)]
        keys = mix64(ngrams[positions] + np.uint64(window_size))
        if bloom_filter is not None:
            is_candidate = may_contain(bloom_filter, keys)
            positions, keys = positions[is_candidate], keys[is_candidate]
        fields = [
            keys.view(np.int64),
            np.full(len(keys), window_size),
            positions - words.offsets[word_to_text[positions]],
        ]
        fields += [
            gather_context(positions, -1 - np.arange(window_size - ngram_size)),
            gather_context(positions, np.arange(window_size)),
        ]
        fingerprint_parts.append(
            pa.StructArray.from_arrays(fields, fields=_FINGERPRINT_TYPE.fields)
        )
        text_index_parts.append(word_to_text[positions])

    text_indices = np.concatenate(text_index_parts)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(words.counts)))
    fingerprints = pa.ListArray.from_arrays(
        offsets,
        pa.concat_arrays(fingerprint_parts).take(
            np.argsort(text_indices, kind="stable")
        ),
    )
    return {"n_words": words.counts, "prints": fingerprints}


def _build_bloom_filter(items: SizedFrame) -> np.ndarray:
    """Build a Bloom filter of the fingerprints. Bits are aggregated in Spark, so only one row per cell is collected."""
    num_cells = min(items.rows + 1, MAX_FILTER_CELLS)

    def compute_cell_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "cell": hash_to_bucket(keys, num_cells),
                    "bits": key_bitmasks(keys).view(np.int64),
                }
            )

    cell_masks = items.frame.select("key").mapInArrow(
        compute_cell_masks, "cell bigint, bits bigint"
    )
    cell_masks = cell_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(num_cells, dtype=np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _extend_matches(prints: DataFrame, items: SizedFrame) -> DataFrame:
    """Return ``document, item_id, start, end`` for fingerprint matches that extend to at least a full window."""

    def common_prefix_length(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item_{side}",
            lambda word, item_word: coalesce(word == item_word, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    # Both sides of the sort-merge join are plain shuffles, so Spark can split partitions skewed by a hot fingerprint.
    joined = prints.join(
        items.frame.hint("broadcast" if items.is_small else "merge"), ["key", "span"]
    )
    start = col("word") - common_prefix_length("before")
    end = col("word") + common_prefix_length("onward")
    extended = joined.withColumns({"start": start, "end": end})
    return extended.filter(col("end") - col("start") >= col("span")).select(
        "document", "item_id", "start", "end"
    )
