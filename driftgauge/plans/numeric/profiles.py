"""Distributions of raw values and scores over time. Statistics use finite values only."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from driftgauge.operators.drift import FREQUENCY_COLUMNS, side_frequencies
from driftgauge.operators.ranks import Distribution, quantile_rank
from driftgauge.operators.sides import (
    explode_comparison_sides,
    snapshot_position,
    week_at,
)
from driftgauge.operators.unpivot import (
    cells,
    replace_slot_with_variable,
    numbers,
    variable_at,
)
from driftgauge.settings import RAW_NUMERIC_COLUMNS
from driftgauge.snapshots import VERSION, Comparison
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame
from driftgauge.sources.scratch import materialize

QUANTILE_ACCURACY = 5_000
"""Accuracy for ``percentile_approx``: the relative rank error is at most 1 / QUANTILE_ACCURACY."""


def numeric_profile_trend(
    spark: SparkSession, source: Source, variables: Sequence[str] = RAW_NUMERIC_COLUMNS
) -> DataFrame:
    """Compute weekly summary statistics for each raw value and score, including the exact median.

    ``outside_previous`` counts values outside the previous week's range, which can reveal a unit change.
    """
    table = open_feature_table(spark, source)
    group_keys = ["position", "slot"]
    values = cells(
        table.rows(table.weeks), numbers(variables), snapshot_position(table.weeks)
    )
    summary_stats = materialize(
        values.groupBy(group_keys).agg(
            count("value").alias("finite_rows"),
            count_if(col("value").isNull()).alias("other_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )
    distribution = Distribution.of(values, group_keys)
    middle_values = distribution.values_at(
        lambda total: [quantile_rank(total, 1, 2), quantile_rank(total + 1, 1, 2)]
    )
    medians = middle_values.select(
        *group_keys, ((col("picked")[0] + col("picked")[1]) / 2).alias("median_value")
    )

    previous_ranges = summary_stats.select(
        col("position") + 1, "slot", "min_value", "max_value"
    ).toDF(*group_keys, "low", "high")
    out_of_range_counts = (
        distribution.counts.join(broadcast(previous_ranges), group_keys)
        .filter(~col("value").between(col("low"), col("high")))
        .groupBy(group_keys)
        .agg(F.sum("rows").alias("outside"))
    )
    profile = metadata_frame(
        spark,
        [
            (i, slot, week.day, name)
            for i, week in enumerate(table.weeks)
            for slot, name in enumerate(variables)
        ],
        "position int, slot int, week date, variable string",
    )
    for metrics in (summary_stats, medians, previous_ranges, out_of_range_counts):
        profile = profile.join(broadcast(metrics), group_keys, "left")
    return profile.fillna(0, ["finite_rows", "other_rows", "outside"]).select(
        "week",
        "variable",
        "finite_rows",
        "other_rows",
        *[f"{stat}_value" for stat in ("min", "max", "mean", "median", "stddev")],
        when(col("low").isNotNull(), col("outside")).alias("outside_previous"),
    )


def numeric_distribution_distance(
    spark: SparkSession, source: Source, variables: Sequence[str] = RAW_NUMERIC_COLUMNS
) -> DataFrame:
    """Compute exact distances between each variable's distributions in consecutive weeks, without binning.

    Returns the Kolmogorov-Smirnov distance, and the Wasserstein distance in the variable's own unit.
    """
    table = open_feature_table(spark, source)
    comparisons = [
        Comparison(latest, previous) for previous, latest in pairwise(table.weeks)
    ]
    group_keys = ["comparison", "slot"]
    counts = (
        cells(
            explode_comparison_sides(table.rows(table.weeks), comparisons),
            numbers(variables),
            "comparison",
            "on_latest",
        )
        .filter(col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .agg(*side_frequencies())
    )
    latest_cdf, previous_cdf = [
        try_divide(f"{name}_upto", f"{name}_total") for name in FREQUENCY_COLUMNS
    ]
    cdf_diff = F.abs(latest_cdf - previous_cdf)
    distances = (
        Distribution(counts, group_keys, FREQUENCY_COLUMNS)
        .cumulative()
        .groupBy(week_at(table.weeks[1:], "comparison").alias("latest_week"), "slot")
        .agg(
            F.sum("freq_latest").alias("n_latest"),
            F.sum("freq_previous").alias("n_previous"),
            F.max(cdf_diff).alias("ks_distance"),
            zeroifnull(F.sum(cdf_diff * (col("next_value") - col("value")))).alias(
                "wasserstein_distance"
            ),
        )
    )
    return replace_slot_with_variable(distances, variables).filter(
        least("n_latest", "n_previous") > 0
    )


def numeric_quantiles_approx(
    spark: SparkSession,
    source: Source,
    variables: Sequence[str] = RAW_NUMERIC_COLUMNS,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate the quantiles of each raw value and score per table version, in a single pass using sketches."""
    values = cells(
        open_feature_table(spark, source).rows(), numbers(variables), VERSION
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        values.filter(col("value").isNotNull())
        .groupBy(VERSION, "slot")
        .agg(
            count("*").alias("finite_rows"),
            percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select(
            VERSION,
            variable_at(variables).alias("variable"),
            lit(list(percentiles))[col("place")].alias("percentile"),
            "finite_rows",
            "estimate",
        )
    )
