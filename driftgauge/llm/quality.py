"""A document quality classifier that uses attention-based multiple-instance learning over passages.

A document is a bag of passages. Each passage has character class, word length and repetition
features, which generalise across languages. An attention network encodes the passages, weights them
and scores their weighted sum, so the most informative passage can determine a document's score.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, octet_length, xxhash64

from driftgauge.llm.arrays import enumerate_runs, lengths_to_offsets, run_starts
from driftgauge.llm.attention import AttentionNetwork
from driftgauge.llm.frames import map_texts, text_hash, join_findings, with_text_fields
from driftgauge.llm.hashing import ngram_hashes, mix64
from driftgauge.llm.texts import NON_SPACE, Words

PASSAGE_WORDS = 64
QUALITY_THRESHOLD = 0.5

# Bytes outside these classes (those of non-ASCII characters) form one additional class.
_BYTE_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "".join(map(chr, range(32))),
    ".",
    ",",
    "!?",
    ":;",
    "'\"-",
    "()[]{}<>",
    "/\\|",
    string.punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_LENGTH_EDGES = (2, 3, 4, 6, 8, 11, 16, 32)
_REPEATED_NGRAM_SIZE = 4
_NUM_FEATURES = (len(_BYTE_CLASSES) + 1) + (len(_WORD_LENGTH_EDGES) + 1) + 4
_OUTPUT_SCHEMA = pa.schema(
    {"quality_score": pa.float64(), "attention": pa.list_(pa.float32())}
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 * 2**20,
) -> AttentionNetwork:
    """Train the classifier on ``labels`` (``doc_id``, and ``quality`` 0 or 1), using text features only.

    The network is fitted on a sample: whole labelled documents taken in hash order, up to
    ``max_documents`` documents and ``max_bytes`` of text. Only their passage features are collected.
    Labels with a null field or no matching document are ignored. Duplicate labels are averaged, and
    duplicate documents count once. With no labelled documents, the model scores every text 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    doc_sizes = docs.select(
        "doc_id", text_hash(), coalesce(octet_length("text"), lit(0)).alias("size")
    ).distinct()
    sample_order = [xxhash64("doc_id", "text_hash"), "doc_id"]
    sample = (
        doc_sizes.filter(col("size") <= max_bytes)
        .join(targets, "doc_id")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    sample = sample.withColumn(
        "bytes", F.sum("size").over(Window.orderBy(*sample_order))
    ).filter(col("bytes") <= max_bytes)

    training_docs = join_findings(
        docs.select("doc_id", "text"), sample, "target"
    ).filter(col("target").isNotNull())
    features = map_texts(_flat_features, pa.list_(pa.float32())).alias("features")
    bags = training_docs.select(
        "doc_id", text_hash(), "target", features
    ).dropDuplicates(["doc_id", "text_hash"])
    bags = bags.toArrow().sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    feature_lists = bags["features"].combine_chunks()
    passage_counts = feature_lists.value_lengths().to_numpy() // _NUM_FEATURES
    return AttentionNetwork.fit(
        feature_lists.flatten().to_numpy().reshape(-1, _NUM_FEATURES),
        passage_counts,
        bags["target"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Add ``quality_score`` and ``attention`` to the documents, replacing any columns with those names.

    The score is the probability of label 1, and ``attention`` holds the weight of each passage. A null
    or empty text is scored as one empty passage. Texts are never truncated. Rows are scored
    independently and without a shuffle, so IDs may be null or duplicated.
    """
    return with_text_fields(
        docs, lambda texts: _score_texts(texts, model), _OUTPUT_SCHEMA
    )


def drop_low_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the documents that score at least ``threshold``, preserving all columns."""
    scores = map_texts(
        lambda texts: pa.array(_score_texts(texts, model)["quality_score"]),
        pa.float64(),
    )
    return docs.filter(scores >= threshold)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words.
    """
    words = Words.of(texts, NON_SPACE)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_indices, positions = enumerate_runs(passage_counts)
    word_offsets = (
        words.offsets[text_indices]
        + positions * words.counts[text_indices] // passage_counts[text_indices]
    )
    byte_offsets = words.text_starts[text_indices]
    byte_offsets[positions > 0] = words.starts[word_offsets[positions > 0]]
    word_counts = np.diff(word_offsets, append=len(words.starts))
    byte_counts = np.diff(byte_offsets, append=len(words.data))

    byte_classes = np.frombuffer(
        b" ".join([*texts, b""]).translate(_BYTE_TO_CLASS), dtype=np.uint8
    )
    length_bins = np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts, side="right"
    )
    hashes = words.hashes()
    passage_word_keys = hashes ^ mix64(np.arange(len(text_indices))).repeat(word_counts)
    text_word_keys = hashes ^ mix64(np.arange(len(texts))).repeat(words.counts)
    is_consecutive_repeat, is_repeated_ngram = np.zeros((2, len(hashes)), dtype=bool)
    is_consecutive_repeat[1:] = text_word_keys[1:] == text_word_keys[:-1]
    is_repeated_ngram[_REPEATED_NGRAM_SIZE - 1 :] = _duplicate_mask(
        ngram_hashes(text_word_keys, _REPEATED_NGRAM_SIZE)
    )

    proportions = [
        _class_proportions(byte_classes, len(_BYTE_CLASSES) + 1, byte_counts),
        _class_proportions(length_bins, len(_WORD_LENGTH_EDGES) + 1, word_counts),
        *(
            _class_proportions(mask, 2, word_counts)[:, 1]
            for mask in (
                is_consecutive_repeat,
                is_repeated_ngram,
                _duplicate_mask(passage_word_keys),
            )
        ),
    ]
    return (
        np.column_stack([*map(np.sqrt, proportions), np.log1p(word_counts)]).astype(
            np.float32
        ),
        passage_counts,
    )


def _score_texts(texts: list[bytes], model: AttentionNetwork) -> dict:
    features, passage_counts = passage_features(texts)
    result = model.forward(features, passage_counts)
    attention = pa.ListArray.from_arrays(
        lengths_to_offsets(passage_counts), result.attention.astype(np.float32)
    )
    # Round off floating-point noise from the matrix product, which depends on the other texts in the batch.
    return {"quality_score": result.scores.round(9), "attention": attention}


def _flat_features(texts: list[bytes]) -> pa.ListArray:
    features, passage_counts = passage_features(texts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(passage_counts * _NUM_FEATURES), features.ravel()
    )


def _class_proportions(
    class_ids: np.ndarray, num_classes: int, lengths: np.ndarray
) -> np.ndarray:
    """Return the proportion of each class per passage, given every element's class and the passage lengths."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_classes, lengths) + class_ids
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), dtype=bool)
    is_duplicate[np.minimum.reduceat(order, run_starts(values[order]))] = False
    return is_duplicate
