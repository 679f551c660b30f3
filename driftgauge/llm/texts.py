"""Task-local helpers for batching whole texts into blocks and tokenizing them into words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftgauge.llm.arrays import lengths_to_offsets, run_starts
from driftgauge.llm.hashing import span_hashes

BLOCK_BYTES = 2**18
"""Target number of bytes of text to process at once. A block exceeds it by at most one text."""

_BYTES_PER_ROW = 64

# Two definitions of a word, as translation tables that map word bytes to 1 and separators to 0.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII letters lower-cased.

    ``data`` holds the texts, each followed by a newline. Word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``t`` begins at byte ``text_starts[t]`` and contains the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_byte_table: bytes) -> "Words":
        data = b"\n".join([*texts, b""]).lower()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.translate(word_byte_table), dtype=bool),
                prepend=False,
            )
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def block_bounds(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges of about ``block_bytes``. A per-row overhead makes empty rows count too."""
    starts = run_starts(lengths_to_offsets(sizes + _BYTES_PER_ROW)[:-1] // block_bytes)
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield the values of a binary column in blocks, replacing nulls with empty bytes."""
    for start, end in block_bounds(byte_lengths(column)):
        yield [text or b"" for text in column[start:end].to_pylist()]
