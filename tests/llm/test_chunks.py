"""Tests for the shuffle between chunks and buckets when a hot key appears in every chunk."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftgauge.llm.arrays import lookup_sorted, sum_by_key
from driftgauge.llm.chunks import (
    lookup_by_bucket,
    combine_lists,
    flatten_lists,
    aggregate_buckets,
    unflatten_like,
)

BATCH_ROWS = 7
SCHEMA = "chunk bigint, bucket bigint, keys array<bigint>, counts array<bigint>"
ROWS = [
    *((chunk, 0, [0, 1 + chunk % 5], [3, 1]) for chunk in range(200)),
    *((chunk, 1 + chunk % 30, [100 + chunk % 30], [2]) for chunk in range(200)),
]


@pytest.fixture
def rows(spark):
    """Yield ``ROWS`` as a DataFrame, with the Arrow batch size set far below the size of the hot bucket."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, BATCH_ROWS)
    yield spark.createDataFrame(ROWS, SCHEMA)
    spark.conf.unset(config_key)


def expected_totals(rows) -> Counter:
    return sum(
        (Counter(dict(zip(keys, counts))) for *_, keys, counts in rows), Counter()
    )


def test_hot_bucket_is_aggregated_in_batches(rows):
    def summarize_batch_sizes(batches):
        lengths = [len(batch) for batch in batches]
        return {"total": sum(lengths), "largest": max(lengths)}

    aggregated = aggregate_buckets(
        rows, summarize_batch_sizes, "total bigint, largest bigint"
    ).collect()
    assert sorted(row[:2] for row in aggregated) == sorted(
        Counter(bucket for _, bucket, *_ in ROWS).items()
    )
    assert max(row.largest for row in aggregated) == BATCH_ROWS


@pytest.mark.parametrize("known_chunks", [None, 12, 0])
def test_lookup_uses_all_reference_rows_in_bucket(rows, known_chunks):
    def build_lookup(batches):
        keys, totals = combine_lists(
            batches, ["keys", "counts"], sum_by_key, chunk_bytes=100
        )
        return lambda batch: {
            "totals": unflatten_like(
                batch["keys"], lookup_sorted(keys, totals, flatten_lists(batch["keys"]))
            )
        }

    reference_df = (
        None
        if known_chunks is None
        else rows.filter(rows.chunk < known_chunks).drop("chunk")
    )
    totals = expected_totals(
        row for row in ROWS if known_chunks is None or row[0] < known_chunks
    )
    expected = [
        (chunk, bucket, [totals[key] for key in keys])
        for chunk, bucket, keys, _ in ROWS
    ]
    assert sorted(
        lookup_by_bucket(
            rows, build_lookup, "totals array<bigint>", reference_df
        ).collect()
    ) == sorted(expected)


def test_combine_lists_buffer_does_not_grow_with_stream_length():
    def measure_peak_buffer(num_batches: int) -> int:
        buffer_sizes = []
        batch = pa.record_batch(
            {"keys": [np.arange(50)], "counts": [np.ones(50, dtype=int)]}
        )

        def combine(keys, counts):
            buffer_sizes.append(len(keys))
            return sum_by_key(keys, counts)

        _, totals = combine_lists(
            iter([batch] * num_batches), ["keys", "counts"], combine, chunk_bytes=1000
        )
        assert totals.tolist() == [num_batches] * 50
        return max(buffer_sizes)

    assert measure_peak_buffer(2000) == measure_peak_buffer(20)
