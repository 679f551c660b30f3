"""Batched shuffles of many tiny records, such as one per word, between the corpus and hash buckets.

The corpus is stored in *chunks* of consecutive documents. A chunk sends each bucket one request row with
an array of its distinct keys and receives an array of results in the same order. Each key is therefore
sent at most once per chunk regardless of its frequency, and records need not carry their origin.

A hot key still sends its bucket one row from every chunk. Bucket rows are therefore streamed,
and a task holds only the bucket's distinct keys in memory, roughly as many as one chunk contains.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    explode,
    lit,
    monotonically_increasing_id,
)

from driftgauge.llm.arrays import lengths_to_offsets, run_starts, sorted_unique
from driftgauge.llm.hashing import hash_to_bucket
from driftgauge.llm.texts import block_bounds, byte_lengths
from driftgauge.sources.scratch import materialize

CHUNK_BYTES = 3 * 2**20
"""Target bytes of text per chunk, exceeded by at most one document. Determines memory usage per task."""

Batches = Iterator[pa.RecordBatch]
LookupHandler = Callable[[pa.RecordBatch], dict[str, pa.Array]]


def store_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Materialize rows with a binary ``text`` column as compressed, numbered chunks: ``chunk, documents``."""

    def compress(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", compression_level=3), use_threads=False
        )
        for documents in split_into_chunks(batches, chunk_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
                writer.write_batch(documents)
            yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})

    compressed = docs.mapInArrow(compress, "documents binary")
    # Chunk ids are nondeterministic, but stable once materialized.
    return materialize(compressed.withColumn("chunk", monotonically_increasing_id()))


def split_into_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in batches:
        for start, end in block_bounds(byte_lengths(batch["text"]), chunk_bytes):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def read_chunks(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and the deserialized documents of each stored chunk."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for chunk_id, documents in zip(rows["chunk"], rows["documents"]):
        yield chunk_id.as_py(), pa.ipc.open_stream(
            documents.as_buffer(), options=options
        ).read_next_batch()
        # Workers are reused, so Arrow would otherwise hold on to their peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def choose_bucket_count(spark: SparkSession, num_chunks: int) -> int:
    """Return a bucket count that limits each bucket to one chunk's worth of data and keeps all tasks busy."""
    return max(num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def partition_by_bucket(
    num_buckets: int, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.RecordBatch:
    """Return one row of lists per non-empty ``bucket``. Each column is a ``(sorted hashes, values)`` pair."""
    bucket_ids = {
        name: hash_to_bucket(hashes, num_buckets)
        for name, (hashes, _) in columns.items()
    }
    used_buckets = sorted_unique(
        np.concatenate([ids[run_starts(ids)] for ids in bucket_ids.values()])
    )
    list_columns = {
        name: pa.ListArray.from_arrays(
            np.searchsorted(bucket_ids[name], np.append(used_buckets, num_buckets)),
            values,
        )
        for name, (_, values) in columns.items()
    }
    return pa.record_batch({"bucket": used_buckets, **list_columns})


def with_chunk_id(batch: pa.RecordBatch, chunk_id: int) -> pa.RecordBatch:
    return batch.append_column("chunk", pa.repeat(chunk_id, len(batch)))


def aggregate_buckets(
    df: DataFrame, aggregate: Callable[[Batches], dict], result_schema: str
) -> DataFrame:
    """Stream each bucket through ``aggregate``, returning one row per ``bucket`` with the ``result_schema`` columns."""

    def aggregate_bucket(bucket: int, batches: Batches) -> Batches:
        yield pa.record_batch(
            {
                name: [value]
                for name, value in {"bucket": bucket, **aggregate(batches)}.items()
            }
        )

    return _map_buckets(
        df.repartition("bucket").sortWithinPartitions("bucket"),
        aggregate_bucket,
        f"bucket bigint, {result_schema}",
    )


def lookup_by_bucket(
    requests: DataFrame,
    build_handler: Callable[[Batches], LookupHandler],
    result_schema: str,
    build_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``chunk`` and ``bucket`` of each request, with its lookup results in the ``result_schema`` columns.

    ``build_handler`` must consume all of a bucket's ``build_df`` rows, passed as one or more possibly empty
    batches, and return a function that handles a batch of its requests. ``build_df`` defaults to the requests.
    """

    def lookup_bucket(_: int, batches: Batches) -> Batches:
        buffered_requests = []

        def iter_build_batches() -> Batches:
            for batch in batches:
                num_build_rows = batch["chunk"].null_count
                yield batch[:num_build_rows]
                if num_build_rows < len(batch):
                    buffered_requests.append(batch[num_build_rows:])
                    return

        handler = build_handler(iter_build_batches())
        for request_batch in chain(buffered_requests, batches):
            yield pa.record_batch(
                {
                    "chunk": request_batch["chunk"],
                    "bucket": request_batch["bucket"],
                    **handler(request_batch),
                }
            )

    if build_df is None:
        # Duplicate rows after the shuffle, so the second pass is buffered by Spark's sort, which can spill to disk.
        combined_df = requests.repartition("bucket").withColumn(
            "chunk", explode(array(lit(None), "chunk"))
        )
    else:
        combined_df = requests.unionByName(
            build_df, allowMissingColumns=True
        ).repartition("bucket")
    sorted_df = combined_df.sortWithinPartitions("bucket", asc_nulls_first("chunk"))
    return _map_buckets(
        sorted_df, lookup_bucket, f"chunk bigint, bucket bigint, {result_schema}"
    )


def combine_lists(
    batches: Batches,
    column_names: Sequence[str],
    combine: Callable[..., tuple[np.ndarray, ...]],
    chunk_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Reduce the flattened values of the named list columns with ``combine``, a few chunks' worth at a time.

    ``combine`` must return arrays in the same format as its inputs, since partial results are fed back into it.
    """
    parts, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes > 4 * chunk_bytes:
            parts = [combine(*map(np.concatenate, zip(*parts)))]
            buffered_bytes = 0
        parts.append([flatten_lists(batch[name]) for name in column_names])
        buffered_bytes += batch.nbytes
    return combine(*map(np.concatenate, zip(*parts)))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def unflatten_like(lists: pa.Array, values: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into lists with the same lengths as ``lists``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()), values
    )


def _map_buckets(
    df: DataFrame, func: Callable[[int, Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket's stream of batches. ``df`` must be partitioned and sorted by bucket."""

    def split_by_bucket(batch: pa.RecordBatch) -> Batches:
        starts = run_starts(batch["bucket"].to_numpy()).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    def process_partition(batches: Batches) -> Batches:
        parts = chain.from_iterable(map(split_by_bucket, batches))
        for bucket, bucket_batches in groupby(
            parts, key=lambda part: part["bucket"][0].as_py()
        ):
            yield from func(bucket, bucket_batches)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)
