"""Licence detection: find notice phrases and SPDX tags in one Aho-Corasick pass, and evaluate the SPDX expressions."""

from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftgauge.llm.arrays import lengths_to_offsets
from driftgauge.llm.frames import with_text_fields
from driftgauge.llm.license_terms import (
    REUSE_SCORES,
    UNKNOWN,
    LicenseTerms,
    evaluate_postfix,
    get_license_terms,
    to_postfix,
)
from driftgauge.llm.texts import ALPHANUMERIC, Words

NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
"""Maps licence notice phrases, normalised to lower-case words, to their licence family."""

SPDX_TAG = "spdx license identifier"

_MENTION_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "labels": pa.list_(pa.string())}
)
_OUTPUT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "reuse_score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    policy: Mapping[str, float] = REUSE_SCORES,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``reuse_score`` to the documents, replacing any columns with those names.

    Words are runs of letters, digits and non-ASCII characters, and phrases match regardless of the
    separators between words. ``mentions`` lists every match, including overlaps, by position and then
    longest first: its starting ``word`` (0-based), the ``phrase`` and the licence families as ``labels``.
    An SPDX tag takes the labels of the expression after it, or ``unknown`` if that is malformed.

    ``reuse_score`` is the policy's score for the most restrictive mention. It ignores phrases nested in
    a longer match, and "all rights reserved" when a licence is also present. Texts with no licence grant
    score 0, as do null and empty texts. Texts are never truncated. Rows are scanned independently and
    without a shuffle, so IDs may be null or duplicated.
    """
    return with_text_fields(docs, _LicenseScanner(notices, policy).scan, _OUTPUT_SCHEMA)


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str], policy: Mapping[str, float]):
        self.notices = dict(notices)
        self.policy = dict(policy)
        self.automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            self.automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> dict:
        words = Words.of(texts, ALPHANUMERIC)
        mentions = [[] for _ in texts]
        mention_scores = [[] for _ in texts]
        max_end = 0
        for start, end, phrase in self._places(words):
            text_index = words.text_of(start)
            if end > words.offsets[text_index + 1]:
                continue
            terms = (
                self._tag_terms(words, end)
                if phrase == SPDX_TAG
                else get_license_terms(self.notices[phrase], self.policy)
            )
            mentions[text_index].append(
                (start - words.offsets[text_index], phrase, sorted(terms.labels))
            )
            if end > max_end and terms.labels != {"proprietary"}:
                mention_scores[text_index].append(terms.freedom)
            max_end = max(max_end, end)
        reuse_scores = [min(scores, default=0.0) for scores in mention_scores]
        return {
            "n_words": words.counts,
            "mentions": mentions,
            "reuse_score": reuse_scores,
        }

    def _places(self, words: Words) -> list[tuple[int, int, str]]:
        """Return the start word index, exclusive end index and phrase of each match in the space-joined words."""
        in_word = np.frombuffer(words.data.translate(ALPHANUMERIC), dtype=bool)
        buffer = np.frombuffer(words.data, dtype=np.uint8).copy()
        keep_mask = in_word.copy()
        buffer[words.ends], keep_mask[words.ends] = ord(" "), True
        space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        matches = []
        for last_space, phrase in self.automaton.iter(
            " " + buffer[keep_mask].tobytes().decode("latin-1")
        ):
            end = int(np.searchsorted(space_offsets, last_space))
            matches.append((end - phrase.count(" ") - 1, end, phrase))
        return sorted(matches, key=lambda match: (match[0], -match[1]))

    def _tag_terms(self, words: Words, end: int) -> LicenseTerms:
        tag_end = words.ends[end - 1]
        try:
            return evaluate_postfix(
                to_postfix(words.data, tag_end + words.data.startswith(b":", tag_end)),
                self.policy,
            )
        except ValueError:
            return get_license_terms(UNKNOWN, self.policy)
