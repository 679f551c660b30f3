"""Simulate the null distribution of net shifts by randomising the direction of each customer's transition.

A *route* is a pair of categories with up to 64 of the customers who moved between them in either
direction. Each trial takes their directions from the bits of a hash of the route and the trial, so both
endpoints get the same draw without a join. Each endpoint is therefore shuffled once, by category, and a
task computes all trials for a batch of routes as one matrix.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

ROUTES_PER_TASK = 250_000
"""Trials are compute-heavy for their input size, so tasks are sized by route count and not left to Spark."""

_HASH_BITS = 64

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)


def simulate_null_shifts(transitions_df: DataFrame, trials: int) -> DataFrame:
    """Return ``variable, trial, shift`` from checkpointed ``variable, previous_value, latest_value, customers`` rows."""

    def generate_random_bits(seeds: np.ndarray) -> np.ndarray:
        increment, *multipliers = _SPLITMIX_CONSTANTS
        bits = seeds.view("u8")[:, None] + np.arange(trials, dtype="u8") * increment
        for shift, multiplier in zip((30, 27), multipliers):
            bits ^= bits >> shift
            bits *= multiplier
        return bits ^ bits >> 31

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_variables = batch["variable"].dictionary_encode()
            for code, variable in enumerate(encoded_variables.dictionary):
                endpoints = batch.filter(encoded_variables.indices.to_numpy() == code)
                seeds, customer_counts, signs = (
                    endpoints[name].to_numpy() for name in ("seed", "movers", "sign")
                )
                forward_counts = np.bitwise_count(
                    generate_random_bits(seeds)
                    >> (_HASH_BITS - customer_counts[:, None]).astype("u8")
                )
                inflows = (2 * forward_counts - customer_counts[:, None]) * signs[
                    :, None
                ]
                categories, start_indices = np.unique(
                    endpoints["category"].to_numpy(), return_index=True
                )
                gains = np.add.reduceat(inflows, start_indices)

                # The first and last categories may span batches. Those between them are fully aggregated.
                partial_gains = {
                    categories[0]: gains[0],
                    categories[-1]: gains[-1],
                    None: gains[1:-1].clip(min=0).sum(axis=0),
                }
                yield pa.record_batch(
                    {
                        "variable": pa.repeat(variable, len(partial_gains)),
                        "category": pa.array(list(partial_gains), pa.int64()),
                        "gains": pa.array(list(partial_gains.values())),
                    }
                )

    route = sort_array(
        array(xxhash64("previous_value"), xxhash64("latest_value"))
    ).alias("route")
    routes_df = transitions_df.groupBy("variable", route).agg(
        F.sum("customers").alias("movers")
    )
    routes_df = routes_df.withColumn("seed", xxhash64("route"))
    # Split in two stages to keep the exploded arrays short, even if billions of customers share a transition.
    routes_df = _split_large_transitions(
        _split_large_transitions(routes_df, _HASH_BITS * 2**14), _HASH_BITS
    )
    (estimated_routes,) = transitions_df.agg(
        F.sum(ceil(col("customers") / _HASH_BITS))
    ).first()
    num_partitions = math.ceil((estimated_routes or 1) / ROUTES_PER_TASK)
    sort_keys = "variable", "category", "seed"
    return (
        routes_df.select("*", posexplode("route").alias("end", "category"))
        .select("variable", "category", "seed", "movers", expr("2 * end - 1 AS sign"))
        # Range partitioning keeps a category's routes contiguous while spreading a skewed category across tasks.
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(run_trials, "variable string, category bigint, gains array<bigint>")
        .select("variable", "category", posexplode("gains").alias("trial", "gained"))
        .groupBy("variable", "trial", "category")
        .agg(F.sum("gained").alias("gained"))
        .groupBy("variable", "trial")
        .agg(F.sum(greatest("gained", lit(0))).alias("shift"))
    )


def _split_large_transitions(routes_df: DataFrame, max_customers: int) -> DataFrame:
    """Split each route into chunks of at most ``max_customers`` customers, each with its own seed."""
    chunks_df = routes_df.withColumn(
        "skipped", explode(sequence(lit(0), col("movers") - 1, lit(max_customers)))
    )
    chunk_size = least(col("movers") - col("skipped"), lit(max_customers))
    return chunks_df.withColumns(
        {"movers": chunk_size, "seed": xxhash64("seed", "skipped")}
    )
