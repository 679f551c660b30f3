"""Task-local operations on word shingle sets: min-max hash signatures and batched exact Jaccard comparison."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from driftgauge.llm.arrays import lengths_to_offsets, sorted_unique
from driftgauge.llm.hashing import ngram_hashes, mix64
from driftgauge.llm.texts import NON_SPACE, Words


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles.

    A non-empty text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = Words.of(texts, NON_SPACE)
    word_hashes = words.hashes()
    shingles = ngram_hashes(word_hashes, shingle_size)
    return [
        (
            sorted_unique(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else ngram_hashes(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def min_max_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Compute a signature row per non-empty set: its minimum under each permutation, then its maximum under each.

    Two sets share a maximum, just like a minimum, with probability equal to their Jaccard
    similarity, so each permutation yields two values (Ji et al., 2013).
    """
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    multipliers, shifts = (
        mix64(np.arange(2 * num_permutations)).astype(np.uint32).reshape(2, -1)
    )
    signatures = np.empty((2, num_permutations, len(sets)), dtype=np.uint32)
    for i in range(num_permutations):
        permuted = elements * (multipliers[i] | 1) + shifts[i]
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(-1, len(sets)).T


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive signature values. A band's values come from different permutations."""
    keys = mix64(np.arange(num_bands))
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def spanning_links(
    sets: list[np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over pairs of sets with at least ``threshold_pct`` % Jaccard similarity.

    The traversal compares each set only with unvisited ones, so a group of near-duplicates takes one pass.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, elements, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[elements] > 1
    set_ids = np.arange(len(sets)).repeat(sizes)[is_shared]
    elements = elements[is_shared]
    shared_sizes = np.bincount(set_ids, minlength=len(sets))
    shared_by_set = np.split(elements, lengths_to_offsets(shared_sizes)[1:-1])

    unvisited = 100 * shared_sizes >= threshold_pct * sizes
    last_seen_in = np.full(len(doc_freqs), -1)
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier and len(set_ids):
            current = frontier.pop()
            set_ids, elements = (
                set_ids[unvisited[set_ids]],
                elements[unvisited[set_ids]],
            )
            last_seen_in[shared_by_set[current]] = current
            intersection_sizes = np.bincount(
                set_ids[last_seen_in[elements] == current], minlength=len(sets)
            )
            neighbours = np.flatnonzero(
                100 * intersection_sizes
                >= threshold_pct * (sizes + sizes[current] - intersection_sizes)
            ).tolist()
            unvisited[neighbours] = False
            frontier += neighbours
            yield from ((current, neighbour) for neighbour in neighbours)
