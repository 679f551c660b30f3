"""Tests that sharding keeps every row, assigns contiguous slots, balances load and cuts few edges."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, md5, octet_length

from driftgauge.llm.queries import balanced_shards
from driftgauge.llm.sharding import assign_shards, equal_value_links, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sample_rows,
)


def shard_by_text_hash(spark, rows, num_shards: int, num_partitions: int = 3):
    docs = make_documents(spark, rows, num_partitions).withColumn(
        "size", octet_length("text")
    )
    return assign_shards(docs, equal_value_links(docs, md5("text")), num_shards)


def assert_contiguous_and_balanced(rows, num_shards: int, slack: float = 0.02):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size or 1
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_load = loads.total() / num_shards
    assert max(loads.values()) <= max(
        mean_load * (1 + slack) + 1, mean_load + max(row.size or 1 for row in rows)
    )


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    write_shards(shard_by_text_hash(spark, EDGE_CASE_ROWS, 4), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert {(row.draw, row.node, row["a.b"]) for row in rows} == {("extra",) * 3}
    assert len({row.shard for row in rows if row.doc_id in (7, 12)}) == 1
    assert_contiguous_and_balanced(rows, 4)


def test_empty_table(spark):
    assert shard_by_text_hash(spark, [], 1).collect() == []


def test_skewed_group_split_does_not_depend_on_partitioning(spark):
    rows = [(i, generate_text(10, i if i % 3 else 0)) for i in range(900)]
    baseline, repartitioned = (
        sorted(shard_by_text_hash(spark, input_rows, 8, n).collect())
        for input_rows, n in ((rows, 1), (rows[::-1], 5))
    )
    assert baseline == repartitioned
    assert_contiguous_and_balanced(baseline, 8)


def test_label_propagation_finds_communities(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(4)
    ]
    invalid_edges = [(1, None), (None, None), (2, 10**9)]
    docs = spark.range(600).select(
        col("id").alias("doc_id"), (col("id") % 7 + 1).alias("size")
    )
    edges_df = spark.createDataFrame(edges + invalid_edges, "one bigint, other bigint")

    def compute_edge_cut_ratio(max_rounds: int) -> float:
        rows = assign_shards(
            docs, edges_df, shards=4, slack=0.1, max_rounds=max_rounds
        ).collect()
        assert_contiguous_and_balanced(rows, 4, slack=0.1)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges) / len(
            edges
        )

    assert compute_edge_cut_ratio(0) > 0.6
    assert compute_edge_cut_ratio(10) < 0.2


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError):
        shard_by_text_hash(spark, [], 0)


def test_shards_of_sample_documents(spark, sample_tables):
    rows = balanced_shards(spark, sample_tables).collect()
    texts = dict(sample_rows(sample_tables))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_and_balanced(rows, 16)
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert loads == pytest.approx([sum(loads) / 16] * 16, rel=0.02)
