"""Iterative proportional fitting: weight one population to match the marginal distributions of another.

A stratum's weight is the product of one factor per margin. The strata are materialized once, and each
step only rewrites the factors of one margin.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from driftgauge.operators.joins import SizedFrame, lookup_join, measure_frame
from driftgauge.sources.scratch import IterationStateStore, materialize


def rake(
    strata_df: DataFrame, margins: Sequence[str], num_iterations: int
) -> DataFrame:
    """Return ``*margins, weight``: the weight of one latest-side row in each stratum, up to a common factor.

    ``strata_df`` has ``freq_latest`` and ``freq_previous`` per combination of the non-null margin
    columns. Each iteration rescales the weights to match the previous distribution of each margin in turn.
    """
    strata_df = materialize(strata_df)
    state_stores = {
        margin: IterationStateStore(strata_df.sparkSession) for margin in margins
    }
    scale_factor = zeroifnull(
        try_divide(F.sum("freq_previous"), F.sum(col("freq_latest") * col("weight")))
    )
    factors: dict[str, SizedFrame] = {}
    for margin in list(margins) * num_iterations:
        previous_factors = factors.pop(margin, None)
        fitted_df = state_stores[margin].keep(
            _apply_weight_factors(strata_df, factors)
            .groupBy(margin)
            .agg(scale_factor.alias("factor"))
        )
        factors[margin] = (
            replace(previous_factors, frame=fitted_df)
            if previous_factors
            else measure_frame(fitted_df)
        )
    return _apply_weight_factors(
        strata_df.filter(col("freq_latest") > 0), factors
    ).select(*margins, "weight")


def _apply_weight_factors(
    strata_df: DataFrame, factors: Mapping[str, SizedFrame]
) -> DataFrame:
    strata_df = strata_df.withColumn("weight", lit(1.0))
    scaled_weight = col("weight") * col("factor")
    for margin, margin_factors in factors.items():
        strata_df = (
            lookup_join(strata_df, margin_factors, [margin])
            .withColumn("weight", scaled_weight)
            .drop("factor")
        )
    return strata_df
