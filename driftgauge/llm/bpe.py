"""Byte-level BPE: an exact, linear-time backtracking encoder and a decoder.

Among all tokenizations of a byte sequence, BPE produces the only one in which every adjacent pair
is *compatible*: encoding the pair's bytes on their own yields exactly those two tokens. The encoder
therefore never applies merges. It tries the longest token at each position, found with an Aho-Corasick
automaton, then shorter ones, and backtracks when none is compatible with the previous token.
No position is entered twice, so even a megabyte without whitespace takes linear time.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from driftgauge.llm.arrays import lengths_to_offsets
from driftgauge.llm.frames import map_texts, with_text_fields
from driftgauge.llm.texts import block_bounds

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Pre-tokenization pattern; matches are encoded separately. Letter classes follow the Unicode version of ``regex``."""

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHE_KEY_LENGTH = 64
_ID_BYTES = 4


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line. The rank is also the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document into the int array ``token_ids``, replacing any existing column of that name.

    There are no special tokens. Null and empty texts produce no tokens, invalid UTF-8 is replaced
    with U+FFFD, and merges of equal rank apply leftmost first. Texts are never truncated. Rows are
    encoded independently and without a shuffle, so document ids may be null or duplicated.
    """
    return docs.withColumn(
        "token_ids", map_texts(Encoder(ranks, pattern).encode, pa.list_(pa.int32()))
    )


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing any existing column of that name.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    decoder = Decoder(ranks)

    @arrow_udf("binary")
    def decode_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, end in block_bounds(
                column.value_lengths().fill_null(0).to_numpy()
            ):
                yield decoder.decode(column[start:end])

    return docs.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single Python worker, adding ``packed_ids`` and ``decoded``.

    The ids are packed in the training file format: consecutive little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    def round_trip(texts: list[bytes]) -> dict:
        packed = encoder.pack(texts)
        return {"packed_ids": packed, "decoded": decoder.decode(_unpack_ids(packed))}

    return with_text_fields(
        docs, round_trip, pa.schema({"packed_ids": pa.binary(), "decoded": pa.binary()})
    )


def encode_and_verify(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like ``encode``, but also add ``round_trips``: whether the ids decode back to the original bytes."""
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    def encode_and_compare(texts: list[bytes]) -> dict:
        ids = encoder.encode(texts)
        return {
            "token_ids": ids,
            "round_trips": pc.equal(decoder.decode(ids), pa.array(texts, pa.binary())),
        }

    return with_text_fields(
        docs,
        encode_and_compare,
        pa.schema({"token_ids": pa.list_(pa.int32()), "round_trips": pa.bool_()}),
    )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in packed])
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), dtype="<i4")
    )


class Decoder:
    """Decodes token ids to bytes using a lookup table indexed by id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )


class _BoundedCache(dict):
    """Memoizes a function, skipping long string keys. The cache is cleared when it is full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Pre-tokenizes and encodes texts, caching encoded pieces and pair compatibility checks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        # The caches reference the vocabulary, not the encoder, so no cycle delays freeing memory when a task ends.
        vocabulary = _Vocabulary(ranks)
        self._pattern = regex.compile(pattern)
        self._pieces = _BoundedCache(
            partial(vocabulary.encode_piece, _BoundedCache(vocabulary.are_compatible))
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        return _unpack_ids(self.pack(texts))

    def pack(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        splits = (
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts
        )
        return [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in splits]


class _Vocabulary:
    """Lookup tables for backtracking, indexed by token id. Tokens are Latin-1 strings, one character per byte.

    A token *pair* is packed into the integer ``left * size + right``, which is cheaper to look up than a tuple.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._size = max(ids.values()) + 1
        self._lengths = [0] * self._size
        self._shorter, self._left_parts, self._right_parts = (
            [None] * self._size for _ in range(3)
        )
        self._merges: dict[int, int] = {}
        # Aho-Corasick reports matches by end position, so match in reverse to get them by start position.
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_str in sorted(ids, key=ids.get):
            self._add(token_str, ids)
        self._backwards.make_automaton()

    def _add(self, token_str: str, ids: dict[str, int]) -> None:
        """Register a token and its merge rule: its unique split into two compatible, lower-ranked tokens."""
        token_id, lengths = ids[token_str], self._lengths
        prefix_lengths = [
            i for i in range(len(token_str) - 1, 0, -1) if token_str[:i] in ids
        ]
        if prefix_lengths:
            splits = (
                (ids[token_str[:i]], ids[token_str[i:]])
                for i in prefix_lengths
                if token_str[i:] in ids
            )
            candidates = (
                left * self._size + right
                for left, right in splits
                if lengths[left] and lengths[right]
            )
            pair = next(filter(self.are_compatible, candidates), None)
            if pair is None:
                raise ValueError(
                    f"Token {token_id} is not a merge of two earlier tokens."
                )
            self._left_parts[token_id], self._right_parts[token_id] = divmod(
                pair, self._size
            )
            self._merges[pair] = token_id
        lengths[token_id] = len(token_str)
        self._shorter[token_id] = (
            ids[token_str[: prefix_lengths[0]]] if prefix_lengths else None
        )
        self._backwards.add_word(token_str[::-1], token_id)

    def are_compatible(self, pair: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        size = self._size
        merges = self._merges
        left_parts = self._left_parts
        right_parts = self._right_parts
        left, right = divmod(pair, size)
        rank_limit = size
        while merges.get(left * size + right, size) >= rank_limit:
            if right_parts[left] is not None and (
                left > right or left_parts[right] is None
            ):
                rank_limit, left = left, right_parts[left]
            elif left_parts[right] is not None:
                # A boundary merge of equal rank is further left, so it also takes priority.
                rank_limit, right = right + 1, left_parts[right]
            else:
                return True
        return False

    def encode_piece(self, is_compatible: Mapping[int, bool], piece: str) -> bytes:
        size = self._size
        lengths = self._lengths
        prefix_ids = self._shorter
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        # Positions index the reversed piece, so encoding is complete at -1.
        position = len(reversed_piece) - 1
        longest_matches = [None] * len(reversed_piece)
        for start, token_id in self._backwards.iter(reversed_piece):
            if longest_matches[start] is None:
                longest_matches[start] = token_id

        token_ids = []
        token_id = longest_matches[position] if piece else None
        while position >= 0:
            if token_id is None:
                rejected_id = token_ids.pop()
                position += lengths[rejected_id]
                token_id = prefix_ids[rejected_id]
            elif not token_ids or is_compatible[token_ids[-1] * size + token_id]:
                token_ids.append(token_id)
                position -= lengths[token_id]
                token_id = longest_matches[position]
            else:
                token_id = prefix_ids[token_id]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)
