"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, without pruning. Each bucket of n-grams becomes one
shard of the filter, at a little over a byte per n-gram. The filter is broadcast, and tasks look up
counts by probing it repeatedly. Since it grows with the corpus, only the shards within a size limit
are broadcast; lookups for the other shards are shuffled to them, which gives identical scores.

Texts are split on ASCII whitespace, A-Z is lower-cased, and one end token is appended to each text.
The end token is also the context of a text's first word. Words are identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, size

from driftgauge.llm.arrays import (
    enumerate_runs,
    lookup_sorted,
    lengths_to_offsets,
    sorted_unique,
    sum_by_key,
)
from driftgauge.llm.bloom import LogFrequencyFilter, LogScale
from driftgauge.llm.chunks import (
    CHUNK_BYTES,
    LookupHandler,
    Batches,
    lookup_by_bucket,
    choose_bucket_count,
    combine_lists,
    partition_by_bucket,
    flatten_lists,
    aggregate_buckets,
    with_chunk_id,
    split_into_chunks,
    unflatten_like,
    read_chunks,
    store_chunks,
)
from driftgauge.llm.frames import text_bytes
from driftgauge.llm.hashing import GOLDEN_GAMMA, hash_to_bucket, mix64
from driftgauge.llm.texts import NON_SPACE, Words, text_blocks
from driftgauge.operators.joins import BROADCAST_BYTES
from driftgauge.sources.scratch import materialize_and_release

SMOOTHING_PSEUDOCOUNT = 0.1
"""Additive smoothing constant, applied to every known word and to one out-of-vocabulary word."""

CONTEXT_WEIGHT = 0.25
CONTEXT_PRIOR = 20.0
"""A context seen c times gets weight ``CONTEXT_WEIGHT * c / (c + CONTEXT_PRIOR)``; lower orders share the rest."""

_END_TOKEN_HASH = GOLDEN_GAMMA

# Words are keyed by their full hash so their counts are exact. The filter keys n-grams by tag (the lower 32 bits).
_COUNTS_SCHEMA = "bucket bigint, words array<bigint>, word_counts array<int>, tags array<int>, tag_counts array<int>"
_SHARD_SCHEMA = (
    "filter binary, words array<bigint>, word_counts array<bigint>, tokens bigint"
)
_LOOKUP_REQUEST_SCHEMA = (
    "bucket bigint, words array<bigint>, tags array<int>, chunk bigint"
)
_LOOKUP_RESPONSE_SCHEMA = "word_counts array<bigint>, levels array<smallint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``shards`` has one row per ``bucket``, with its ``filter`` shard and exact word counts."""

    shards: DataFrame
    buckets: int
    order: int
    scale: LogScale
    tokens: int
    distinct_tokens: int
    largest_shard_bytes: int


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    base: float = 1.5,
    bits_per_entry: int = 10,
    chunk_bytes: int = CHUNK_BYTES,
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens in all texts, and quantise the counts in powers of ``base``.

    Ten bits per entry give a false positive rate of about 2%. A null or empty text counts as one end
    token, and duplicate rows are each counted. Empty input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = choose_bucket_count(
        docs.sparkSession, math.ceil(total_bytes / chunk_bytes)
    )
    scale = LogScale(base)

    def count_ngrams(batches: Batches) -> Batches:
        for documents in split_into_chunks(batches, chunk_bytes):
            ngrams = _TokenBatch(documents["text"], order).grams
            words, word_counts = np.unique(ngrams[0], return_counts=True)
            higher_order, higher_order_counts = np.unique(
                np.concatenate([words[:0], *ngrams[1:]]), return_counts=True
            )
            yield partition_by_bucket(
                num_buckets,
                words=(words, words.view(np.int64)),
                word_counts=(words, word_counts.astype(np.int32)),
                tags=(higher_order, _hashes_to_tags(higher_order)),
                tag_counts=(higher_order, higher_order_counts.astype(np.int32)),
            )

    def merge_counts(
        words: np.ndarray,
        word_counts: np.ndarray,
        tags: np.ndarray,
        tag_counts: np.ndarray,
    ) -> tuple:
        return *sum_by_key(words, word_counts), *sum_by_key(tags, tag_counts)

    def build_shard_row(batches: Batches) -> dict:
        columns = ["words", "word_counts", "tags", "tag_counts"]
        words, word_counts, tags, tag_counts = combine_lists(
            batches, columns, merge_counts, chunk_bytes
        )
        levels = scale.levels(np.append(word_counts, tag_counts))
        filter_bytes = LogFrequencyFilter.build_shard(
            np.append(_hashes_to_tags(words), tags), levels, bits_per_entry
        )
        return {
            "filter": filter_bytes,
            "words": words,
            "word_counts": word_counts,
            "tokens": word_counts.sum(),
        }

    counts = docs.select(text_bytes()).mapInArrow(count_ngrams, _COUNTS_SCHEMA)
    shards = materialize_and_release(
        aggregate_buckets(counts, build_shard_row, _SHARD_SCHEMA)
    )
    totals = shards.agg(
        F.sum("tokens"), F.sum(size("words")), F.max(octet_length("filter"))
    ).first()
    return LanguageModel(
        shards, num_buckets, order, scale, *(total or 0 for total in totals)
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row; other columns are ignored.

    ``score`` is the log10 probability of the whole text under the filter's counts, interpolated from
    unigrams up to the model's order. ``unigram_score`` is a baseline computed from exact unigram
    counts only, and ``n_known`` counts the tokens seen in training. A null or empty text is scored
    as a single end token. IDs are passed through and may be null or duplicated.
    """
    num_buckets = model.buckets
    order = model.order
    scale = model.scale
    smoothed_total = model.tokens + SMOOTHING_PSEUDOCOUNT * (model.distinct_tokens + 1)
    num_broadcast_shards = min(
        num_buckets, broadcast_bytes // max(model.largest_shard_bytes, 8)
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(_collect_filter_shards(model, num_broadcast_shards))
    )

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id, documents in read_chunks(batch):
                ngrams = _TokenBatch(documents["text"], order).grams
                words = sorted_unique(ngrams[0])
                remote_keys = sorted_unique(
                    np.concatenate(
                        [
                            hashes[
                                hash_to_bucket(hashes, num_buckets)
                                >= num_broadcast_shards
                            ]
                            for hashes in ngrams
                        ]
                    )
                )
                yield with_chunk_id(
                    partition_by_bucket(
                        num_buckets,
                        words=(words, words.view(np.int64)),
                        tags=(remote_keys, _hashes_to_tags(remote_keys)),
                    ),
                    chunk_id,
                )

    def make_lookup_handler(batches: Batches) -> LookupHandler:
        shard = pa.Table.from_batches(batches)
        words = flatten_lists(shard["words"])
        word_counts = flatten_lists(shard["word_counts"])
        bloom = LogFrequencyFilter.of_shards(shard["filter"].to_pylist() or [None])

        def handle_lookup(request: pa.RecordBatch) -> dict:
            counts = lookup_sorted(words, word_counts, flatten_lists(request["words"]))
            tags = flatten_lists(request["tags"])
            levels = bloom.levels(np.zeros(len(tags), dtype=int), tags, scale.top_level)
            return {
                "word_counts": unflatten_like(request["words"], counts),
                "levels": unflatten_like(request["tags"], levels),
            }

        return handle_lookup

    def score_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        ((_, documents),) = read_chunks(chunk)
        # Sorting by bucket puts the responses in hash order, with the non-broadcast shards last.
        tokens = _TokenBatch(documents["text"], order)
        chunk_responses = chunk_responses.sort_by("bucket")
        exact_counts = flatten_lists(chunk_responses["word_counts"])[
            np.unique(tokens.grams[0], return_inverse=True)[1]
        ]
        keys, key_indices = np.unique(np.concatenate(tokens.grams), return_inverse=True)
        remote_levels = flatten_lists(chunk_responses["levels"])
        keys = keys[: len(keys) - len(remote_levels)]
        bloom = LogFrequencyFilter(**broadcast.value)
        local_levels = bloom.levels(
            hash_to_bucket(keys, num_buckets), _hashes_to_tags(keys), scale.top_level
        )
        counts = scale.counts(np.append(local_levels, remote_levels))[key_indices]
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.sum_per_text(np.sign(exact_counts)),
                "unigram_score": tokens.sum_per_text(
                    np.log10((exact_counts + SMOOTHING_PSEUDOCOUNT) / smoothed_total)
                ),
                "score": tokens.sum_per_text(
                    np.log10(_interpolate_probabilities(tokens, counts, smoothed_total))
                ),
            }
        )

    chunks = store_chunks(
        docs.select(col("doc_id").cast("bigint"), text_bytes()), chunk_bytes
    )
    requests = chunks.mapInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
    responses = materialize_and_release(
        lookup_by_bucket(
            requests,
            make_lookup_handler,
            _LOOKUP_RESPONSE_SCHEMA,
            model.shards.drop("tokens"),
        )
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
    )


class _TokenBatch:
    """The concatenated tokens of a batch of texts.

    ``grams[n - 1]`` holds the hash of the n-gram ending at each token whose position in its text is at least ``n - 2``.
    """

    def __init__(self, texts: pa.Array, order: int):
        blocks = (Words.of(block, NON_SPACE) for block in text_blocks(texts))
        token_blocks = [
            (
                np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH),
                words.counts + 1,
            )
            for words in blocks
        ]
        tokens, self.lengths = map(np.concatenate, zip(*token_blocks))
        self.places = enumerate_runs(self.lengths)[1]
        self.grams, ngrams = [tokens], tokens
        for n in range(2, order + 1):
            ngrams = mix64(
                np.where(self.places == 0, _END_TOKEN_HASH, np.roll(ngrams, 1))
                * GOLDEN_GAMMA
                + tokens
            )
            self.grams.append(ngrams[self.places >= n - 2])

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])


def _interpolate_probabilities(
    tokens: _TokenBatch, counts: np.ndarray, smoothed_total: float
) -> np.ndarray:
    """Return each token's interpolated probability, given estimated counts for the concatenated ``tokens.grams``."""
    lower_order_count, *higher_order_counts = np.split(
        counts, np.cumsum([len(ngrams) for ngrams in tokens.grams[:-1]], dtype=int)
    )
    probability = (lower_order_count + SMOOTHING_PSEUDOCOUNT) / smoothed_total
    for min_position, estimates in enumerate(higher_order_counts):
        has_context = tokens.places >= min_position
        # For a text's first token, np.roll supplies an end token's count as the context count.
        context_count = np.roll(lower_order_count, 1) * has_context
        count = np.zeros(len(lower_order_count))
        count[has_context] = estimates
        # An n-gram cannot be more frequent than its prefix or suffix. Clamping removes many filter false positives.
        count = np.minimum(count, np.minimum(context_count, lower_order_count))
        weight = CONTEXT_WEIGHT / (context_count + CONTEXT_PRIOR)
        probability = weight * count + (1 - weight * context_count) * probability
        lower_order_count = count
    return np.minimum(probability, 1)


def _collect_filter_shards(model: LanguageModel, num_shards: int) -> LogFrequencyFilter:
    filters_by_bucket = dict(
        model.shards.filter(col("bucket") < num_shards)
        .select("bucket", "filter")
        .collect()
    )
    return LogFrequencyFilter.of_shards(
        [filters_by_bucket.get(bucket) for bucket in range(num_shards)]
    )


def _hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32)
