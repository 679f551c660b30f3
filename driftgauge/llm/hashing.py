"""Vectorised 64-bit hashes of byte spans and n-grams, deterministic across processes."""

import numpy as np
import xxhash

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(2**32 - 1)
_LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_MAX_VECTORISED_SPAN = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` slice."""
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = np.flatnonzero(lengths <= _MAX_VECTORISED_SPAN)
    offset = 0
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    for i in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sequence of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.full(num_ngrams, ngram_size, dtype=np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``window_size``.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so identical windows
    always select the same element.
    """
    sort_keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_size += step
    return (sort_keys & _LOW_32_MASK).view(np.int64)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to buckets. The mapping is monotonic, so sorted hashes yield sorted bucket ids."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)
