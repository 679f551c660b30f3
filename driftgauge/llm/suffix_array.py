"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form an interval, and the intervals nest like the nodes of a
suffix tree. One stack-based scan of the longest common prefix (LCP) array visits them all. The
prefix of an interval cannot be extended to the right. If the bytes before its suffixes differ, it
cannot be extended to the left either: it is a maximal repeat, and the interval lists its occurrences.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

_LEFT_DIVERSE = -1


class Passage(NamedTuple):
    """A text whose first ``starts`` suffixes are indexed, with its locations in the corpus."""

    text: bytes
    starts: int
    places: list


class Repeat(NamedTuple):
    """The length of a repeated substring and the (passage index, start offset) of every occurrence."""

    length: int
    occurrences: Sequence[tuple[int, int]]


def maximal_repeats(passages: Sequence[Passage], min_length: int) -> Iterator[Repeat]:
    """Yield the repeats of at least ``min_length`` bytes that cannot be extended within the passages.

    Shorter common prefixes do not matter, so the array is built in buckets of suffixes that share
    their first ``min_length`` bytes. A passage with several locations is indexed only once.
    """
    buckets = defaultdict(list)
    for passage_idx, (text, num_suffixes, _) in enumerate(passages):
        for offset in range(num_suffixes):
            buckets[text[offset : offset + min_length]].append((passage_idx, offset))

    for bucket in buckets.values():
        left_bytes = {
            passages[passage_idx].text[offset - 1] if offset else _LEFT_DIVERSE
            for passage_idx, offset in bucket
        }
        if len(left_bytes) > 1 or _LEFT_DIVERSE in left_bytes:
            yield from _scan_lcp_intervals(passages, bucket)


def _scan_lcp_intervals(
    passages: Sequence[Passage], bucket: list[tuple[int, int]]
) -> Iterator[Repeat]:
    suffixes, suffix_array = zip(
        *sorted(
            (passages[passage_idx].text[offset:], (passage_idx, offset))
            for passage_idx, offset in bucket
        )
    )
    lcp_array = [*starmap(_common_prefix_length, pairwise(suffixes)), 0]

    # Each entry is an open interval: (prefix length, first rank, byte preceding all its suffixes so far).
    stack = [(0, 0, _LEFT_DIVERSE)]
    for rank, ((passage_idx, offset), lcp) in enumerate(zip(suffix_array, lcp_array)):
        first_rank = rank
        left_byte = passages[passage_idx].text[offset - 1] if offset else _LEFT_DIVERSE
        if len(passages[passage_idx].places) > 1 and len(suffixes[rank]) > stack[-1][0]:
            stack.append((len(suffixes[rank]), rank, left_byte))
        while stack and stack[-1][0] >= lcp:
            length, first_rank, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if length > lcp and left_byte == _LEFT_DIVERSE:
                yield Repeat(length, suffix_array[first_rank : rank + 1])
        stack.append((lcp, first_rank, left_byte))


def _common_prefix_length(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8
