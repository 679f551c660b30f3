"""Near-duplicate detection with min-max hashing, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Signatures are split into LSH bands, and sets that match in a band share a *bucket*.
3. A bucket's sets are grouped into a *tile*, where one task compares them and emits a spanning forest.
   Candidate pairs are never materialised as rows.
4. A bucket too large for one tile is split, with its smallest node (the *leader*) replicated to every tile,
   which is enough to connect mutual near-duplicates. Sets that remain disconnected but share enough
   shingles to have an edge are then compared block by block, so no bucket is capped or skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from driftgauge.llm.arrays import lengths_to_offsets
from driftgauge.llm.frames import (
    map_groups,
    map_texts,
    text_hash,
    unique_column_name,
    join_findings,
    with_text_fields,
)
from driftgauge.llm.shingles import (
    band_keys,
    min_max_signatures,
    shingle_sets,
    spanning_links,
)
from driftgauge.operators.components import connected_components
from driftgauge.operators.joins import SizedFrame, lookup_join, measure_frame
from driftgauge.sources.scratch import materialize, materialize_and_release

_SIGNATURE_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent``.

    With the default bands, a pair at 80% similarity has a one in twenty million chance of sharing no bucket.
    ``block_shingles`` sets the tile size, and does not change which buckets are searched.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_values: int = 4
    block_shingles: int = 2**15

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.bands % 2:
            raise ValueError(
                "percent must be from 1 to 100, and bands must be even: half for minima, half for maxima."
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, n_shingles, component_id`` for every row; other columns are ignored.

    ``component_id`` is the smallest ID in the connected component. Texts are split on ASCII whitespace,
    with A-Z lower-cased, and are never truncated. A text that is null or has no words has no shingles
    and no edges. Rows sharing an ID form one node, which has the edges of all its texts.
    A row with a null ID has no edges and a null component.
    """
    signatures = with_text_fields(
        docs.select("doc_id", "text"),
        lambda texts: _compute_signatures(texts, similarity),
        _SIGNATURE_SCHEMA,
    )
    signatures = materialize(
        signatures.select(
            col("doc_id").cast("bigint").alias("node"),
            text_hash(),
            *_SIGNATURE_SCHEMA.names,
        )
    )
    valid_signatures = signatures.filter(
        col("node").isNotNull() & (col("n_shingles") > 0)
    )

    representative = F.min(struct("node", "text_hash", "n_shingles", "buckets")).alias(
        "first"
    )
    distinct_sets = (
        valid_signatures.groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    distinct_sets = materialize_and_release(distinct_sets)
    canonical_nodes = measure_frame(
        distinct_sets.filter(col("copies") > 1).select(
            "digest", col("node").alias("original")
        )
    )
    exact_edges = lookup_join(
        valid_signatures.select("digest", "node"), canonical_nodes, ["digest"]
    ).drop("digest")

    members = _bucket_members(distinct_sets, similarity)
    shingles = _load_shingle_sets(
        docs,
        distinct_sets.join(members.select("node").distinct(), "node", "left_semi"),
        similarity,
    )
    components = measure_frame(
        connected_components(
            exact_edges.union(
                _find_similarity_edges(
                    _build_leader_tiles(members), shingles, similarity
                )
            )
        )
    )
    if (
        tiles := _build_remaining_tiles(members, components, shingles, similarity)
    ) is not None:
        components = measure_frame(
            connected_components(
                components.frame.union(
                    _find_similarity_edges(tiles, shingles, similarity)
                )
            )
        )

    labelled = _with_components(
        signatures.select("node", "text_hash", "n_shingles"), components
    )
    return labelled.withColumnsRenamed({"node": "doc_id", "component": "component_id"})


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, preserving all columns.

    Rows with the same ID and text are deduplicated. Rows with a null ID are all kept.
    """
    status_col = unique_column_name(docs, "fate")
    row_counts = (
        near_duplicate_groups(docs, similarity)
        .dropna()
        .groupBy("doc_id", "text_hash", "component_id")
        .count()
    )
    status = when(col("doc_id") != col("component_id"), "copy").when(
        col("count") > 1, "repeated"
    )
    flagged = join_findings(
        docs, row_counts.withColumn(status_col, status).dropna(), status_col
    )
    deduplicated = flagged.filter(col(status_col) == "repeated").dropDuplicates(
        ["doc_id", "text"]
    )
    return flagged.filter(col(status_col).isNull()).union(deduplicated).drop(status_col)


def _compute_signatures(texts: list[bytes], similarity: SimilarityConfig) -> dict:
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = [shingles for shingles in sets if len(shingles)]
    permutations = similarity.bands * similarity.band_values // 2
    keys = (
        band_keys(min_max_signatures(non_empty, permutations), similarity.bands).ravel()
        if non_empty
        else []
    )
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * similarity.bands),
            pa.array(keys, pa.int64()),
        ),
    }


def _bucket_members(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket, node, n_shingles`` for buckets with multiple sets, plus their ``leader`` and ``blocks``."""
    members = distinct_sets.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    num_blocks = _next_power_of_two(
        least(F.sum("n_shingles") / similarity.block_shingles, count("*") - 1)
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), num_blocks.alias("blocks")
    )
    return materialize_and_release(
        lookup_join(
            members, measure_frame(buckets.filter(col("blocks") > 0)), ["bucket"]
        )
    )


def _load_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, shingles`` for the candidates. Re-reading these few texts is cheaper than storing every set."""

    def compute_shingles(texts: list[bytes]) -> pa.ListArray:
        sets = shingle_sets(texts, similarity.shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
            np.concatenate(sets).view(np.int64),
        )

    joined = join_findings(
        docs.select("doc_id", "text"),
        candidates.withColumn("doc_id", col("node")),
        "node",
    )
    shingles = map_texts(compute_shingles, pa.list_(pa.int64())).alias("shingles")
    return materialize_and_release(
        joined.filter(col("node").isNotNull()).select("node", shingles)
    )


def _find_similarity_edges(
    tiles: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the similar sets within each tile, given ``tile, node`` rows."""

    def find_tile_edges(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes, sets = zip(*sorted(rows, key=lambda row: row[0]))
        # Link each node directly to its tree's smallest node: same connectivity as the forest, less work downstream.
        roots = list(nodes)
        for parent, child in spanning_links(sets, similarity.percent):
            roots[child] = roots[parent]
            yield nodes[child], roots[child]

    edge_type = pa.struct({"node": pa.int64(), "centre": pa.int64()})
    return materialize_and_release(
        map_groups(
            tiles.distinct().join(shingles, "node"),
            ["tile"],
            find_tile_edges,
            edge_type,
        )
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    non_leaders = members.filter(col("node") != col("leader"))
    tile = xxhash64("leader", _node_block_id("blocks"))
    return non_leaders.select(
        tile.alias("tile"), explode(array("node", "leader")).alias("node")
    )


def _build_remaining_tiles(
    members: DataFrame,
    components: SizedFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame | None:
    """Build tiles for the pairs in split buckets that could still merge two components, or None if there are none.

    Pairs within a bucket's largest component need no comparison. Other nodes (``stray_blocks``) are compared with all.
    """
    split_members = _with_components(
        members.filter(col("blocks") > 1).drop("blocks"), components
    )
    multi_component_buckets = measure_frame(
        _find_multi_component_keys(split_members, "bucket")
    )
    if not multi_component_buckets.rows:
        return None
    unresolved = materialize(
        lookup_join(split_members, multi_component_buckets, ["bucket"])
    )
    candidates = measure_frame(
        _find_cross_component_candidates(
            unresolved.select("node", "component").distinct(),
            shingles,
            similarity.percent,
        )
    )
    if not candidates.rows:
        return None
    unresolved = lookup_join(unresolved, candidates, ["node"])

    component_sizes = unresolved.groupBy("bucket", "component").agg(
        F.sum("n_shingles").alias("weight")
    )
    block_plans = component_sizes.groupBy("bucket").agg(
        max_by("component", "weight").alias("main"),
        _next_power_of_two(
            (F.sum("weight") - F.max("weight")) / similarity.block_shingles
        ).alias("stray_blocks"),
        _next_power_of_two(F.max("weight") / similarity.block_shingles).alias(
            "main_blocks"
        ),
    )
    num_other_blocks = col("stray_blocks")
    is_outside_main = col("component") != col("main")
    block_id = when(is_outside_main, _node_block_id("stray_blocks")).otherwise(
        num_other_blocks + _node_block_id("main_blocks")
    )
    paired_block_ids = sequence(
        lit(0),
        num_other_blocks + when(is_outside_main, col("main_blocks")).otherwise(0) - 1,
    )
    return (
        lookup_join(
            unresolved,
            measure_frame(block_plans.filter(num_other_blocks > 0)),
            ["bucket"],
        )
        .select(
            "leader",
            "node",
            block_id.alias("own"),
            explode(paired_block_ids).alias("partner"),
        )
        .select(
            xxhash64(
                "leader", least("own", "partner"), greatest("own", "partner")
            ).alias("tile"),
            "node",
        )
    )


def _find_cross_component_candidates(
    nodes: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly reach the threshold.

    This avoids pairwise block comparisons for the many documents that only share boilerplate.
    """
    node_shingles = materialize_and_release(nodes.join(shingles, "node")).select(
        "node",
        "component",
        size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = lookup_join(
        node_shingles,
        measure_frame(_find_multi_component_keys(node_shingles, "shingle")),
        ["shingle"],
    )
    shared_counts = shared_shingles.groupBy("node", "size").count()
    return shared_counts.filter(100 * col("count") >= percent * col("size")).select(
        "node"
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    spans_components = (F.min("component") < F.max("component")).alias("several")
    return df.groupBy(key).agg(spans_components).filter("several").select(key)


def _with_components(df: DataFrame, components: SizedFrame) -> DataFrame:
    return lookup_join(df, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _next_power_of_two(num_blocks: Column) -> Column:
    """Round up to a power of two (null for 0), so a leader's similarly sized buckets split alike and share tiles."""
    return F.pow(2, ceil(log2(ceil(num_blocks)))).cast("bigint")


def _node_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), num_blocks_col)
