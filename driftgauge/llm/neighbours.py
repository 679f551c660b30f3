"""Approximate nearest neighbour search by cosine similarity, with one vantage-point tree per shard.

Vectors are hash-partitioned with the ID in the key, so heavily duplicated vectors do not cause skew.
Queries are shuffled in blocks. Each task searches one tree with one block, and Spark merges the results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from driftgauge.llm.vantage_tree import TreeSearch, VantageTree
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.sources.scratch import materialize

_INDEX_SCHEMA = "dimensions int, shard bigint, ids binary, vectors binary, radii binary, leaf_size bigint"


def build_index(
    embeddings: DataFrame, shard_values: int = 2**19, leaf_size: int = 64
) -> DataFrame:
    """Index every ``vec_id, embedding`` row. The index has one row per shard and can be saved as a table.

    A shard holds about ``shard_values`` floats. Rows with a null ID are excluded, as are vectors that are
    null, empty or zero or contain a null or non-finite component. Exact duplicate rows are indexed once.
    """

    def build_shard_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_as_arrays(shard), leaf_size)
        arrays = {
            name: [getattr(tree, name).tobytes()]
            for name in ("ids", "vectors", "radii")
        }
        return pa.table(
            {
                "dimensions": [key[0]],
                "shard": [key[1]],
                **arrays,
                "leaf_size": [leaf_size],
            }
        )

    return materialize(
        _partition_embeddings(embeddings, shard_values)
        .groupBy("dimensions", "part")
        .applyInArrow(build_shard_tree, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    factor: float = 3.0,
    block_values: int = 2**17,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` neighbours found per ``vec_id, embedding`` query.

    ``factor`` controls pruning: 1 gives the exact neighbours, and larger values compare fewer vectors.
    ``score`` is always the exact cosine similarity in double precision, and ties go to the smaller ID.
    A query searches all vectors of the same dimension except those with its own ID, and returns fewer
    than ``k`` rows if there are too few. Queries that ``build_index`` would exclude return no rows, and
    different queries with the same ID share one ranking. Other columns are ignored.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1.")

    def serialize_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        ids, vectors = _as_arrays(block)
        return pa.table(
            {
                "dimensions": [key[0]],
                "query_ids": [ids.tobytes()],
                "queries": [vectors.tobytes()],
            }
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(
                    _search_shard(batch.slice(row_index, 1).to_pylist()[0], k, factor)
                )

    blocks = _partition_embeddings(queries, block_values).groupBy("dimensions", "part")
    blocks = blocks.applyInArrow(
        serialize_block, "dimensions int, query_ids binary, queries binary"
    )
    last_shards = measure_frame(
        index.groupBy("dimensions").agg(F.max("shard").alias("last_shard"))
    )
    routed_blocks = lookup_join(blocks, last_shards, ["dimensions"])
    routed_blocks = routed_blocks.withColumn(
        "shard", explode(sequence(lit(0), "last_shard"))
    )
    shard_block_pairs = index.hint("merge").join(routed_blocks, ["dimensions", "shard"])
    candidates = shard_block_pairs.mapInArrow(
        search_batches, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_embeddings(
    embeddings: DataFrame, values_per_partition: int
) -> DataFrame:
    """Return valid vectors with their ``dimensions`` and a hash ``part`` of about ``values_per_partition`` floats."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("dimensions")
    )
    partition_counts = measure_frame(
        valid_vectors.groupBy("dimensions").agg(
            ceil(F.sum("dimensions") / values_per_partition).alias("parts")
        )
    )
    partition_id = pmod(xxhash64("vec_id", "embedding"), "parts").alias("part")
    return lookup_join(
        valid_vectors.distinct(), partition_counts, ["dimensions"]
    ).select("dimensions", partition_id, "vec_id", "embedding")


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _search_shard(row: dict, k: int, factor: float) -> dict[str, np.ndarray]:
    ids, query_ids = (
        np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "query_ids")
    )
    shape = -1, row["dimensions"]
    vectors, queries = (
        np.frombuffer(row[name]).reshape(shape) for name in ("vectors", "queries")
    )
    tree = VantageTree(ids, vectors, np.frombuffer(row["radii"]), row["leaf_size"])
    return TreeSearch(tree, query_ids, queries, k, factor).neighbours()
