"""Small test corpora. All text is synthetic, including licence notices and junk content."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

CLASHING_NAMES = (
    "document",
    "text_hash",
    "score",
    "spans",
    "node",
    "count",
    "bucket",
    "chunk",
    "draw",
    "before",
    "fate",
    "hit",
    "removed",
    "kept",
    "shard",
    "slot",
    "n_words",
    "token_ids",
    "lang_pred",
    "quality_score",
    "target",
    "a.b",
)


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ten ra su bel or in ü"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "oNE"),
    (6, "É é İ ß \x00 \x1c     日本語 🙂 123"),
    (7, generate_text(40, 1)),
    (7, generate_text(40, 1)),
    (8, generate_text(40, 2)),
    (8, generate_text(40, 3)),
    (None, generate_text(40, 1)),
    (None, None),
    (-(2**62), generate_text(30, 4)),
    (2**62, generate_text(30, 4)),
    (9, "x" * 30_000),
    (10, generate_text(60_000, 5)),
    (11, "... 42 !!!"),
    (12, generate_text(40, 1)),
]
"""Nulls, empty and very long texts, ties, duplicate rows and duplicate IDs."""


def make_documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def sample_rows(
    folder: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        Path(folder, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def split_plain_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
