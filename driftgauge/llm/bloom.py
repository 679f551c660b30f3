"""Blocked Bloom filters over well-mixed 64-bit hashes. A key's bits share one 64-bit block, so a probe is a single read."""

from dataclasses import dataclass

import numpy as np

from driftgauge.llm.arrays import enumerate_runs, lengths_to_offsets
from driftgauge.llm.hashing import hash_to_bucket, mix64

_BITS_SET_PER_KEY = 5


def key_bitmasks(hashes: np.ndarray) -> np.ndarray:
    """Return the bitmask each key sets in its block. The block index is given by ``hash_to_bucket``."""
    masks = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = key_bitmasks(hashes)
    return blocks[hash_to_bucket(hashes, len(blocks))] & masks == masks


class LogScale:
    """Quantises counts into levels with geometrically increasing lower bounds. Level 0 represents a count of 0."""

    def __init__(self, base: float):
        if base <= 1:
            raise ValueError("The base of the quantisation must exceed 1.")
        self._lower_ends = np.unique(np.ceil(base ** np.arange(64 / np.log2(base) + 1)))
        self.top_level = len(self._lower_ends) - 1

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lower_ends, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return np.append(0, (self._lower_ends[:-1] + self._lower_ends[1:] - 1) / 2)[
            levels
        ]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Log-frequency Bloom filter that stores quantised counts in unary (Talbot and Osborne, 2007).

    A key at level n is inserted as (key, 1) through (key, n). The filter is a concatenation of shards,
    and within a shard each key is identified by a 32-bit *tag*. Levels are never underestimated, and
    each level of overestimation requires one additional false positive.
    """

    cells: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def build_shard(tags: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> bytes:
        key_indices, level_indices = enumerate_runs(levels)
        hashes = _hash_entries(tags[key_indices], level_indices)
        blocks = np.zeros(len(hashes) * bits_per_entry // 64 + 1, dtype=np.uint64)
        np.bitwise_or.at(
            blocks, hash_to_bucket(hashes, len(blocks)), key_bitmasks(hashes)
        )
        return blocks.tobytes()

    @classmethod
    def of_shards(cls, shards: list[bytes | None]) -> "LogFrequencyFilter":
        """Concatenate serialised shards into one filter, treating ``None`` as an empty shard."""
        shards = [shard or bytes(8) for shard in shards]
        return cls(
            np.frombuffer(b"".join(shards), np.uint64),
            lengths_to_offsets([len(shard) // 8 for shard in shards]),
        )

    def levels(
        self, shards: np.ndarray, tags: np.ndarray, top_level: int
    ) -> np.ndarray:
        """Return each key's level by probing successive levels until the first miss."""
        levels = np.zeros(len(tags), dtype=np.int16)
        pending = np.arange(len(tags))
        shard_sizes = np.diff(self.offsets).astype(np.uint64)
        for level_index in range(top_level):
            hashes = _hash_entries(tags[pending], level_index)
            shard_ids = shards[pending]
            masks = key_bitmasks(hashes)
            pending = pending[
                self.cells[
                    self.offsets[shard_ids]
                    + hash_to_bucket(hashes, shard_sizes[shard_ids])
                ]
                & masks
                == masks
            ]
            if not len(pending):
                break
            levels[pending] += 1
        return levels


def _hash_entries(tags: np.ndarray, level_indices: np.ndarray | int) -> np.ndarray:
    return mix64(tags.astype(np.int64) << 32 | level_indices)
