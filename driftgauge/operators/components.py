"""Connected components for graphs of any size and diameter.

Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a
star centered on its minimum node. Neither step adds edges, and each round roughly halves path lengths.
Each step is one aggregation and one lookup join, so no single task receives all edges of a high-degree node.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from driftgauge.operators.joins import SizedFrame, lookup_join, measure_frame
from driftgauge.sources.scratch import IterationStateStore, materialize


def linked_groups(memberships_df: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared keys, given bigint ``key, node`` rows.

    Returns ``node, component``, where ``component`` is the minimum node in the group. Nodes that share
    no key with another node are omitted.
    """
    node_bounds_df = memberships_df.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared_keys = measure_frame(
        node_bounds_df.filter(col("low") < col("high")).drop("high")
    )
    return connected_components(
        lookup_join(memberships_df, shared_keys, ["key"]).select("node", "low")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-isolated node, where ``component`` is the minimum reachable node.

    ``edges_df`` has two bigint columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    *_, stars_df = iter_star_rounds(edges_df)
    return stars_df.union(stars_df.select("low").distinct().select("low", "low")).toDF(
        "node", "component"
    )


def iter_star_rounds(edges_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``high, low`` edges initially and after each round. Each result is valid until the iterator advances."""
    state_store = IterationStateStore(edges_df.sparkSession)
    endpoints_df = edges_df.toDF("one", "other")
    oriented_df = endpoints_df.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    edges_df = state_store.keep(oriented_df.filter(col("high") > col("low")).distinct())
    max_edges = edges_df.count()
    yield edges_df
    while not _is_star_forest(edges_df):
        edges_df = state_store.keep(
            _small_star(materialize(_large_star(edges_df, max_edges)), max_edges)
        )
        yield edges_df


def _min_neighbours(edges_df: DataFrame, join_key: str, max_edges: int) -> SizedFrame:
    return measure_frame(
        edges_df.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest")),
        max_rows=max_edges,
    )


def _large_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df, "low", max_edges), ["low"], "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df, "high", max_edges), ["high"]
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("is_inner")
    )
    return nodes_df.filter("is_inner").count() == 0
