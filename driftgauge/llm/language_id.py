"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram *binds* its letters: their vectors
are rotated by position and multiplied element-wise. A text *bundles* its n-grams by summing their vectors,
and a language's prototype bundles all its texts. A text is assigned the language whose prototype has
the highest cosine similarity. Model size is independent of the corpus size and its scripts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from driftgauge.llm.arrays import run_starts
from driftgauge.llm.frames import text_bytes, with_text_fields
from driftgauge.llm.hashing import mix64
from driftgauge.llm.texts import text_blocks

UNDETERMINED = "und"

MAX_LANGUAGES = 2_000
"""Maximum number of prototypes sent to each task. Fitting more distinct labels raises an error."""

_WORD_SEPARATOR = ord(" ")
_LETTER_BITS = 21
_NGRAM_SIZE = 3
_NGRAMS_PER_BATCH = 512
_TEXTS_PER_BATCH = 256
_OUTPUT_SCHEMA = pa.schema({"lang_pred": pa.string(), "lang_score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def fit_profiles(docs: DataFrame, dimensions: int = 4096) -> LanguageProfiles:
    """Fit one prototype per ``lang``. Vectors are pre-aggregated per partition, so only partial sums are shuffled.

    Rows with a null language or no letters are ignored. Duplicate rows count once per occurrence.
    """
    if dimensions <= 0 or dimensions % 256:
        raise ValueError("The number of dimensions must be a positive multiple of 256.")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, dtype=np.int64))
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for label_index, language in enumerate(labels.dictionary.to_pylist()):
                for texts in text_blocks(
                    batch["text"].filter(labels.indices.to_numpy() == label_index)
                ):
                    ngrams, weights = map(
                        np.concatenate, zip(*_weighted_trigrams(texts))
                    )
                    if len(ngrams):
                        sums[language] += _sum_trigram_vectors(
                            [(ngrams, weights)], dimensions
                        )[0].astype(np.int64)
        for language, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "place": np.arange(dimensions),
                    "total": vector,
                }
            )

    labelled_docs = docs.filter(col("lang").isNotNull()).select("lang", text_bytes())
    rows = (
        labelled_docs.mapInArrow(
            compute_partial_sums, "lang string, place bigint, total bigint"
        )
        .groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "total"))).total.alias("vector"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    vectors = np.array([row.vector for row in rows], dtype=np.float64).reshape(
        len(rows), dimensions
    )
    return LanguageProfiles([row.lang for row in rows], _l2_normalize(vectors))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the documents, replacing any existing columns of those names.

    The score is the cosine similarity to the nearest prototype, clipped at 0; ties are broken
    alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if ``profiles`` has no languages. Texts are never truncated. Rows are processed
    independently and without a shuffle, so document ids may be null or duplicated.
    """

    def predict(texts: list[bytes]) -> dict:
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        trigrams = _weighted_trigrams(texts) if profiles.languages else []
        scorable_rows = [row for row, (ngrams, _) in enumerate(trigrams) if len(ngrams)]
        for start in range(0, len(scorable_rows), _TEXTS_PER_BATCH):
            rows = scorable_rows[start : start + _TEXTS_PER_BATCH]
            vectors = _sum_trigram_vectors(
                [trigrams[row] for row in rows], profiles.prototypes.shape[1]
            )
            for row, vector in zip(rows, _l2_normalize(vectors.astype(np.float64))):
                similarities = np.einsum("ld,d->l", profiles.prototypes, vector)
                languages[row], scores[row] = (
                    profiles.languages[similarities.argmax()],
                    similarities.max(),
                )
        return {"lang_pred": languages, "lang_score": scores.clip(0, 1)}

    return with_text_fields(docs, predict, _OUTPUT_SCHEMA)


def _weighted_trigrams(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct trigrams of lowercase letters and separators, packed into integers, with weights.

    A weight is the rounded square root of the count, so a heavily repeated word does not dominate.
    Integer weights also make sums exact, and therefore independent of the partitioning.
    """
    code_points = [
        np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )
        for text in texts
    ]
    code_point_counts = np.bincount(np.concatenate(code_points))
    symbol_table = np.full(len(code_point_counts), _WORD_SEPARATOR, dtype=np.int64)
    letters = [
        code_point
        for code_point in np.flatnonzero(code_point_counts).tolist()
        if chr(code_point).isalpha()
    ]
    symbol_table[letters] = letters

    trigrams = []
    for symbols in map(symbol_table.take, code_points):
        is_letter = symbols != _WORD_SEPARATOR
        symbols = symbols[np.append(True, is_letter[1:] | is_letter[:-1])]
        ngrams = np.sort(
            symbols[:-2] << 2 * _LETTER_BITS
            | symbols[1:-1] << _LETTER_BITS
            | symbols[2:]
        )
        starts = run_starts(ngrams)
        trigrams.append(
            (ngrams[starts], np.rint(np.sqrt(np.diff(starts, append=len(ngrams)))))
        )
    return trigrams


def _encode_trigrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, where 1 represents -1 so that multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    packed_vectors = np.zeros((len(ngrams), len(lanes)), dtype=np.uint64)
    for position in range(_NGRAM_SIZE):
        letters, inverse = np.unique(
            ngrams >> position * _LETTER_BITS & 2**_LETTER_BITS - 1, return_inverse=True
        )
        packed_vectors ^= np.roll(
            mix64(letters[:, None] << 32 | lanes), position, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _sum_trigram_vectors(
    trigrams: list[tuple[np.ndarray, np.ndarray]], dimensions: int
) -> np.ndarray:
    """Return the weighted sum of each text's trigram vectors."""
    text_indices = np.repeat(
        np.arange(len(trigrams)), [len(ngrams) for ngrams, _ in trigrams]
    )
    ngrams, weights = map(np.concatenate, zip(*trigrams))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    negative_weights = np.zeros((len(trigrams), dimensions), dtype=np.float32)
    for start in range(0, len(unique_ngrams), _NGRAMS_PER_BATCH):
        bits = _encode_trigrams(
            unique_ngrams[start : start + _NGRAMS_PER_BATCH], dimensions
        )
        batch_indices = np.flatnonzero(
            (inverse >= start) & (inverse < start + len(bits))
        )
        batch_weights = np.bincount(
            text_indices[batch_indices] * len(bits) + inverse[batch_indices] - start,
            weights[batch_indices],
            len(trigrams) * len(bits),
        )
        negative_weights += batch_weights.reshape(len(trigrams), len(bits)).astype(
            np.float32
        ) @ bits.astype(np.float32)
    return np.bincount(text_indices, weights)[:, None] - 2 * negative_weights


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
