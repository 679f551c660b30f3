"""Sharding by balanced label propagation, which co-locates linked documents in evenly sized shards.

Linked documents start out evenly distributed. In each round they propose a move to the shard that
holds most of their neighbours, and each shard accepts the best proposals up to its capacity. Small
unlinked documents then balance the shard sizes. Only joins, aggregations and window functions are
used: one number per shard is collected to the driver, and no task sorts a whole shard.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.sources.scratch import IterationStateStore, materialize

_LARGE_DOC_DIVISOR = 50
"""A document is considered large if it exceeds the mean shard size divided by this value."""


def equal_value_links(docs: DataFrame, value: Column) -> DataFrame:
    """Link each document to the lowest id with the same non-null value, such as a digest of the text."""
    keyed = docs.select("doc_id", value.alias("value")).dropna()
    id_bounds = keyed.groupBy("value").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    duplicate_values = measure_frame(
        id_bounds.filter(col("lowest") < col("highest")).drop("highest")
    )
    return lookup_join(keyed, duplicate_values, ["value"]).select("doc_id", "lowest")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    slack: float = 0.02,
    max_rounds: int = 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    ``docs`` must have ``doc_id`` and ``size`` columns, and ``links`` two columns of ids. Moves never fill
    a shard beyond ``1 + slack`` times the mean size, so a group too large for that is split. Otherwise a
    shard exceeds the mean by at most one document. When most documents are linked, raising ``slack`` or
    ``max_rounds`` lets more of them move.

    Ties are broken by a hash of the id, so the result does not depend on the partitioning. Rows that share
    a linked id move together. A size that is null or below 1 counts as 1. Rows with a null id have no
    links, and links to null or unknown ids are ignored. Existing ``shard`` and ``slot`` columns are
    replaced. All other columns go through the shuffle, so drop text columns that are not needed.
    """
    if shards < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard, and the slack cannot be negative."
        )
    size = greatest(col("size").cast("bigint"), lit(1)).alias("size")
    df = docs.drop("shard", "slot").select(
        struct("*").alias("document"), col("doc_id").alias("node"), size
    )
    df = _with_shuffle_key(df)
    row_count, total_size = _count_and_size(df)

    directed_edges = links.toDF("node", "neighbour").filter(
        col("node") != col("neighbour")
    )
    both_directions = expr(
        "array((node, neighbour), (neighbour AS node, node AS neighbour))"
    )
    edges = materialize(directed_edges.select(inline(both_directions)).distinct())
    nodes = _select_graph_nodes(
        df, edges, bulky_size=total_size / shards / _LARGE_DOC_DIVISOR
    )
    labels, loads = _propagate_labels(
        nodes, edges, shards, math.ceil(total_size / shards * (1 + slack)), max_rounds
    )

    assigned = lookup_join(
        df,
        measure_frame(labels.select("node", "shard"), max_rows=labels.count()),
        ["node"],
        "left",
    )
    quota_assigned = _assign_by_quota(
        assigned.filter(col("shard").isNull()),
        _compute_fill_quotas(loads, total_size),
        row_count,
    )
    assigned = materialize(
        assigned.filter(col("shard").isNotNull()).unionByName(quota_assigned)
    )
    numbered = _with_prefix_sum(assigned, row_count, lit(1), ["shard"])
    return numbered.select("document.*", "shard", col("before").alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_shuffle_key(df: DataFrame) -> DataFrame:
    """Materialize the rows and add ``draw``: a hash of the id, or of a generated id if it is null or duplicated."""
    df = materialize(
        df.withColumn("draw", xxhash64(monotonically_increasing_id(), lit("row")))
    )
    duplicate_ids = measure_frame(df.groupBy("node").count().filter(col("count") > 1))
    has_unique_id = col("node").isNotNull() & col("count").isNull()
    shuffle_key = when(has_unique_id, xxhash64("node")).otherwise(col("draw"))
    return (
        lookup_join(df, duplicate_ids, ["node"], "left")
        .withColumn("draw", shuffle_key)
        .drop("count")
    )


def _select_graph_nodes(
    df: DataFrame, edges: DataFrame, bulky_size: float
) -> DataFrame:
    """Select the ids to assign first: those with links, and those too large to use for balancing the shards."""
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = (
        df.dropna(subset="node")
        .groupBy("node")
        .agg(F.sum("size").alias("size"))
        .join(degrees, "node", "left")
    )
    nodes = nodes.filter(col("degree").isNotNull() | (col("size") > bulky_size))
    return materialize(nodes.withColumn("draw", xxhash64("node")))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: int, max_rounds: int
) -> tuple[DataFrame, list[int]]:
    """Run label propagation, returning the nodes with their ``shard`` and the total node size per shard."""
    node_count, total_size = _count_and_size(nodes)
    state_store = IterationStateStore(nodes.sparkSession)
    labels = state_store.keep(
        _assign_by_quota(nodes, [total_size / shards] * shards, node_count)
    )
    loads = _compute_shard_loads(labels, shards)
    for _ in range(max_rounds):
        free_capacity = array(*(lit(capacity - load).cast("bigint") for load in loads))[
            col("target")
        ]
        proposals = materialize(
            _propose_moves(labels, edges, free_capacity, node_count)
        )
        if not proposals.count():
            break
        ranked = _with_prefix_sum(
            _drop_conflicting_moves(proposals, edges, node_count),
            node_count,
            col("size"),
            ["target"],
            ["cost"],
        )
        accepted = ranked.filter(col("before") + col("size") <= free_capacity).select(
            "node", "target"
        )
        updated_labels = labels.join(accepted, "node", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        labels = state_store.keep(updated_labels.drop("target"))
        loads = _compute_shard_loads(labels, shards)
    return labels, loads


def _propose_moves(
    labels: DataFrame, edges: DataFrame, free_capacity: Column, node_count: int
) -> DataFrame:
    """Propose moves to a ``target`` shard with capacity that reduce the edge cut. ``cost`` is the change in the cut."""
    neighbour_shards = labels.select(
        col("node").alias("neighbour"), col("shard").alias("target")
    )
    neighbour_counts = (
        lookup_join(
            edges, measure_frame(neighbour_shards, max_rows=node_count), ["neighbour"]
        )
        .groupBy("node", "target")
        .count()
    )
    candidate = struct("count", xxhash64("node", "target").alias("tie"), "target")
    return (
        neighbour_counts.join(labels, "node")
        .groupBy(labels.columns)
        .agg(
            F.max(when(col("size") <= free_capacity, candidate)).alias("best"),
            F.sum(when(col("target") == col("shard"), col("count")).otherwise(0)).alias(
                "at_home"
            ),
        )
        .select(
            *labels.columns,
            "best.target",
            (col("at_home") - col("best.count")).alias("cost")
        )
        .filter(col("cost") < 0)
    )


def _drop_conflicting_moves(
    proposals: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Drop a node's move if a lower-degree neighbour on its target shard also proposes one.

    Neighbours that move in the same round could otherwise swap shards and stay separated.
    """
    node_moves = measure_frame(
        proposals.select("node", "target", "degree", "draw"), max_rows=node_count
    )
    neighbour_moves = proposals.select("node", "shard", "degree", "draw").toDF(
        "neighbour", "target", "its_degree", "its_draw"
    )
    conflicts = lookup_join(
        lookup_join(edges, node_moves, ["node"]),
        measure_frame(neighbour_moves, max_rows=node_count),
        ["neighbour", "target"],
    )
    deferred = (
        conflicts.filter(array("its_degree", "its_draw") < array("degree", "draw"))
        .select("node")
        .distinct()
    )
    return materialize(proposals.join(deferred, "node", "left_anti"))


def _count_and_size(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), zeroifnull(F.sum("size"))).first()


def _compute_shard_loads(labels: DataFrame, shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _compute_fill_quotas(loads: Sequence[int], total_size: int) -> list[float]:
    """Compute the size to add per shard by water-filling: loads sum to ``total_size``, and those that grow end equal."""
    unassigned_size = total_size - sum(loads)
    target_load = min(
        (unassigned_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0.0) for load in loads]


def _assign_by_quota(
    df: DataFrame, quotas: Sequence[float], max_rows: int
) -> DataFrame:
    """Assign each row to the ``shard`` whose quota range contains the row's midpoint in the running total of sizes."""
    midpoint = col("before") + col("size") / 2
    boundaries = lit(list(accumulate(quotas))[:-1]).cast("array<double>")
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    return (
        _with_prefix_sum(df, max_rows, col("size"))
        .withColumn("shard", shard)
        .drop("before")
    )


def _with_prefix_sum(
    df: DataFrame,
    max_rows: int,
    value: Column,
    partition_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, ordered by ``order_cols`` and then ``draw``.

    The leading bits of ``draw`` split each group into buckets. One window sums across buckets and another
    within each bucket, so each sorts only about ``sqrt(max_rows)`` rows.
    """
    bucket_bits = max_rows.bit_length() // 2 or 1
    df = df.withColumn("lot", shiftright("draw", 64 - bucket_bits))
    bucket_keys = [*partition_cols, *order_cols, "lot"]
    preceding_buckets = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols, "lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(bucket_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sums = df.groupBy(bucket_keys).agg(F.sum(value).alias("before"))
    bucket_sums = bucket_sums.withColumn(
        "before", zeroifnull(F.sum("before").over(preceding_buckets))
    )
    prefix_sum = col("before") + zeroifnull(F.sum(value).over(preceding_rows))
    return (
        df.join(bucket_sums, bucket_keys).withColumn("before", prefix_sum).drop("lot")
    )
