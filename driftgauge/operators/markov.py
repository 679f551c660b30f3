"""Project category shares with a Markov chain built from one week of transitions."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, zeroifnull

from driftgauge.functions.shares import percentage
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.operators.moves import category_flows
from driftgauge.sources.scratch import IterationStateStore, materialize


def project_shares(transitions_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Project shares to each horizon, returning ``variable, category, weeks_ahead, pct_now, pct_projected``.

    ``transitions_df`` has non-null ``variable, previous_value, latest_value, customers``. A category with no
    outgoing transitions is treated as an absorbing state. Each weekly step is one join and one aggregation.
    """
    transitions_df = materialize(transitions_df)
    keys = ["variable", "category"]
    totals_df = broadcast(
        transitions_df.groupBy("variable").agg(F.sum("customers").alias("total"))
    )
    flows_df = category_flows(transitions_df).join(totals_df, "variable")
    initial_state = measure_frame(
        flows_df.select(*keys, "started", percentage("ended", "total").alias("pct_now"))
    )

    outgoing_df = lookup_join(
        transitions_df.withColumnRenamed("previous_value", "category"),
        initial_state,
        keys,
    ).select(
        *keys,
        col("latest_value").alias("target"),
        (col("customers") / col("started")).alias("chance")
    )
    absorbing_df = initial_state.frame.filter(col("started") == 0).select(
        *keys, "category", lit(1.0)
    )
    probabilities_df = materialize(outgoing_df.union(absorbing_df))

    state_store = IterationStateStore(transitions_df.sparkSession)
    projections = []
    shares_df = initial_state.frame.select(*keys, col("pct_now").alias("pct"))
    for week in range(1, max(horizons) + 1):
        # No step has more categories than the initial state, so reuse its size as an upper bound.
        incoming_df = lookup_join(
            probabilities_df, replace(initial_state, frame=shares_df), keys
        )
        by_target = incoming_df.groupBy("variable", col("target").alias("category"))
        shares_df = state_store.keep(
            by_target.agg(F.sum(col("pct") * col("chance")).alias("pct"))
        )
        if week in horizons:
            columns = (
                lit(week).alias("weeks_ahead"),
                "pct_now",
                zeroifnull("pct").alias("pct_projected"),
            )
            projections.append(
                materialize(
                    initial_state.frame.join(shares_df, keys, "left").select(
                        *keys, *columns
                    )
                )
            )
    return reduce(DataFrame.union, projections)
