"""Drift scores and rankings for every week or commit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log2,
    row_number,
    sqrt,
    try_divide,
    when,
)

from driftgauge.functions.shares import exceeds_threshold
from driftgauge.operators.drift import largest_shifts
from driftgauge.plans.views import get_compared_shares, weekly_drift
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame

PSI_FLOOR = 0.0001
"""Lower bound on fractions in the population stability index (PSI), keeping it finite for unseen categories."""


def drift_variable_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each feature's weekly drift with four distances between its latest and previous distributions.

    The metrics are total variation distance, Jensen-Shannon divergence in bits, population stability
    index and Pearson's chi-square.
    """
    p, q = _category_fractions()
    clipped_p = greatest(p, lit(PSI_FLOOR))
    clipped_q = greatest(q, lit(PSI_FLOOR))
    category_total = col("freq_latest") + col("freq_previous")
    chi_square = (
        (p - q) * (p - q) * col("total_latest") * col("total_previous") / category_total
    )

    def kl_divergence_term(fraction: Column) -> Column:
        return when(fraction > 0, fraction * log2(2 * fraction / (p + q))).otherwise(
            0.0
        )

    return (
        weekly_drift(open_feature_table(spark, source), settings)
        .groupBy("latest_week", "variable")
        .agg(
            count("*").alias("categories"),
            (F.sum(F.abs(p - q)) / 2).alias("total_variation"),
            (F.sum(kl_divergence_term(p) + kl_divergence_term(q)) / 2).alias(
                "js_divergence"
            ),
            F.sum((clipped_p - clipped_q) * log(clipped_p / clipped_q)).alias("psi"),
            F.sum(chi_square).alias("chi_square"),
        )
    )


def drift_top_movers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, places: int = 10
) -> DataFrame:
    """List each week's categories with the largest absolute change in share, across all features.

    Spark keeps only each task's top N rows before the shuffle, so no task sorts a whole week.
    """
    rank_window = Window.partitionBy("latest_week").orderBy(
        F.abs("pct_diff").desc(), "variable", "category"
    )
    return (
        weekly_drift(open_feature_table(spark, source), settings)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "latest_week",
            "place",
            "variable",
            "category",
            "pct_previous",
            "pct_latest",
            "pct_diff",
        )
        .withColumn("flagged", exceeds_threshold("pct_diff", settings.threshold))
    )


def rare_category_shifts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_ratio: float = 1.5,
    min_z: float = 4.0,
) -> DataFrame:
    """List each week's categories that grew or shrank sharply but are too rare to exceed the drift threshold.

    A category is listed if one of its shares is at least ``min_ratio`` times the other and the absolute
    two-proportion ``z_score`` exceeds ``min_z`` (by default, about one false positive in 16,000 tests).
    ``share_ratio`` is the latest share divided by the previous one, or null for a new category.
    """
    p, q = _category_fractions()
    pooled = (col("freq_latest") + col("freq_previous")) / (
        col("total_latest") + col("total_previous")
    )
    standard_error = sqrt(
        pooled * (1 - pooled) * (1 / col("total_latest") + 1 / col("total_previous"))
    )
    return (
        weekly_drift(open_feature_table(spark, source), settings)
        .filter(
            ~exceeds_threshold("pct_diff", settings.threshold)
            & (greatest(p, q) >= min_ratio * least(p, q))
        )
        .withColumns(
            {
                "share_ratio": try_divide(p, q),
                "z_score": try_divide(p - q, standard_error),
            }
        )
        .filter(exceeds_threshold("z_score", min_z))
        .select(
            "latest_week",
            "variable",
            "category",
            "freq_previous",
            "freq_latest",
            "pct_diff",
            "share_ratio",
            "z_score",
        )
    )


def drift_threshold_tuning(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10),
) -> DataFrame:
    """Count the alerts that each feature would have raised over all weeks at each candidate threshold."""
    weekly_alerts = (
        weekly_drift(open_feature_table(spark, source), settings)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("variable", "threshold", "comparison")
        .agg(count_if(exceeds_threshold("pct_diff", col("threshold"))).alias("alerts"))
    )
    return weekly_alerts.groupBy("variable", "threshold").agg(
        count("*").alias("pairs_compared"),
        count_if(col("alerts") > 0).alias("pairs_flagged"),
        F.sum("alerts").alias("alerts"),
    )


def drift_by_commit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute drift to the commit that introduced it, including midweek writes and reloads."""
    table = open_feature_table(spark, source)
    commit_pairs = table.successive_pairs(table.commits, settings.rules)
    commit_variables = metadata_frame(
        spark,
        [
            (
                index,
                pair.latest.version,
                pair.previous.version,
                name,
                pair.latest.operation,
                pair.latest.job_name,
            )
            for index, pair in enumerate(commit_pairs)
            for name in pair.variables
        ],
        f"comparison int, {VERSION} bigint, previous_version bigint, variable string, "
        "commit_op string, job_name string",
    )
    shifts = largest_shifts(
        get_compared_shares(table, commit_pairs),
        ["comparison", "variable"],
        settings.threshold,
    )
    return (
        commit_variables.join(shifts, ["comparison", "variable"], "left")
        .select(
            *commit_variables.columns[1:],
            "max_shift",
            "top_category",
            "flagged_categories",
        )
        .fillna(0, ["flagged_categories"])
    )


def _category_fractions() -> tuple[Column, Column]:
    """Return a category's unrounded fraction of rows in the latest and previous snapshots."""
    return col("freq_latest") / col("total_latest"), col("freq_previous") / col(
        "total_previous"
    )
