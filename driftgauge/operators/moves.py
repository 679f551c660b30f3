"""Aggregations over transition counts: rows of ``variable, previous_value, latest_value, customers``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from driftgauge.functions.shares import sum_if
from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.sources.scratch import materialize

MOVE_COLUMNS = ("variable", "previous_value", "latest_value")


def category_flows(transitions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the marginal totals of each transition matrix: ``*by, variable, category, started, ended, kept``.

    These count the customers in the category before the transition, after it, and both.
    """
    endpoints_df = transitions_df.select(
        "*",
        posexplode(array("previous_value", "latest_value")).alias("end", "category"),
    )
    is_start = col("end") == 0
    return endpoints_df.groupBy(*by, "variable", "category").agg(
        sum_if(is_start, "customers").alias("started"),
        sum_if(~is_start, "customers").alias("ended"),
        sum_if(
            is_start & ~is_distinct_from("previous_value", "latest_value"), "customers"
        ).alias("kept"),
    )


def compare_with_earlier_weeks(
    transitions_df: DataFrame, is_latest: Column
) -> DataFrame:
    """Return each transition in the latest pair of weeks with its counts over all earlier pairs.

    ``made_now`` counts the customers who made the transition, out of ``started_now`` who had its
    previous value. ``made_before`` and ``started_before`` are the same counts for the earlier pairs.
    """
    counts_df = materialize(
        transitions_df.groupBy(*MOVE_COLUMNS).agg(
            sum_if(is_latest, "customers").alias("made_now"),
            sum_if(~is_latest, "customers").alias("made_before"),
        )
    )
    origin_keys = ["variable", "previous_value"]
    origin_totals_df = counts_df.groupBy(origin_keys).agg(
        F.sum("made_now").alias("started_now"),
        F.sum("made_before").alias("started_before"),
    )
    return lookup_join(
        counts_df.filter(col("made_now") > 0),
        measure_frame(origin_totals_df),
        origin_keys,
    )
