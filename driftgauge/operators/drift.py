"""Distribution drift: how each category's share of the rows changed between snapshots.

All variables are counted in one scan, and partial aggregation combines frequent categories before
the shuffle. The number of scans and shuffles is independent of the number of variables and comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct, when

from driftgauge.functions.shares import (
    drift_flag,
    exceeds_threshold,
    rounded_percentage,
    percentage_point_change,
    sum_if,
)
from driftgauge.functions.values import as_category
from driftgauge.operators.sides import (
    LABEL_COLUMNS,
    join_comparison_labels,
    explode_comparison_sides,
)
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, texts
from driftgauge.snapshots import VERSION, Comparison

FREQUENCY_COLUMNS = ("freq_latest", "freq_previous")
SHARE_COLUMNS = ("pct_latest", "pct_previous", "pct_diff")


def version_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count rows of unioned snapshots per string value, including null, as ``table_version, variable, value, freq``."""
    grouped = cells(df, texts(df, variables), VERSION).groupBy(VERSION, "slot", "value")
    return replace_slot_with_variable(grouped.agg(count("*").alias("freq")), variables)


def side_frequencies(weight_column: str | None = None) -> list[Column]:
    """Build the ``freq_latest`` and ``freq_previous`` aggregates, counting rows or summing ``weight_column``."""
    conditions = col("on_latest"), ~col("on_latest")
    return [
        (
            sum_if(condition, weight_column) if weight_column else count_if(condition)
        ).alias(name)
        for condition, name in zip(conditions, FREQUENCY_COLUMNS)
    ]


def side_counts(
    sides_df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per category on each side, returning ``*by, variable, category, freq_latest, freq_previous``."""
    counts_df = (
        cells(sides_df, texts(sides_df, variables), "on_latest", *by)
        .groupBy(*by, "slot", as_category("value").alias("category"))
        .agg(*side_frequencies())
    )
    return replace_slot_with_variable(counts_df, variables)


def side_totals(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum both frequencies per group, returning ``*by, total_latest, total_previous``."""
    return counts_df.groupBy(*by).agg(
        F.sum("freq_latest").alias("total_latest"),
        F.sum("freq_previous").alias("total_previous"),
    )


def with_totals(counts_df: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Join ``side_totals`` to the counts. ``by`` must be low-cardinality metadata, such as variable and comparison.

    A window would send all categories of a free-text variable to one task. The totals are
    aggregated and broadcast instead, reusing the shuffle that produced the counts.
    """
    return counts_df.join(broadcast(side_totals(counts_df, by)), list(by))


def with_shares(counts_df: DataFrame) -> DataFrame:
    """Add ``SHARE_COLUMNS`` to counts that already include totals. Shares are null for an empty side."""
    pct_latest = rounded_percentage("freq_latest", "total_latest")
    pct_previous = rounded_percentage("freq_previous", "total_previous")
    return counts_df.withColumns(
        dict(
            zip(
                SHARE_COLUMNS,
                [
                    pct_latest,
                    pct_previous,
                    percentage_point_change(pct_latest, pct_previous),
                ],
            )
        )
    )


def pair_shares(sides_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute frequencies, totals and shares for each variable and category present on either side."""
    return with_shares(with_totals(side_counts(sides_df, variables)))


def compared_shares(
    counts_df: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Compute labelled ``pair_shares`` for multiple comparisons from the ``version_counts`` of their snapshots."""
    sides_df = explode_comparison_sides(counts_df, comparisons).withColumn(
        "category", as_category("value")
    )
    frequencies_df = sides_df.groupBy("comparison", "variable", "category").agg(
        *side_frequencies("freq")
    )
    return join_comparison_labels(
        with_shares(with_totals(frequencies_df, ["comparison", "variable"])),
        comparisons,
    )


def largest_shifts(
    shares_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Summarize drift per group, returning ``*by, max_shift, top_category, flagged_categories``.

    Ties go to the category that sorts first. ``max_shift`` and ``top_category`` are null if either side is empty.
    """
    abs_shift = F.abs("pct_diff")
    sort_key = when(abs_shift.isNotNull(), struct(-abs_shift, "category"))
    return shares_df.groupBy(*by).agg(
        F.max(abs_shift).alias("max_shift"),
        F.min(sort_key).category.alias("top_category"),
        count_if(exceeds_threshold("pct_diff", threshold)).alias("flagged_categories"),
    )


def flag_shares(
    counts_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Build a report of keys, frequencies, shares and ``flagged`` from counts that already include totals."""
    flagged = exceeds_threshold("pct_diff", threshold).alias("flagged")
    return with_shares(counts_df).select(
        *keys, *FREQUENCY_COLUMNS, *SHARE_COLUMNS, flagged
    )


def format_drift_report(
    shares_df: DataFrame, threshold: float | Column, leading: Sequence[str] = ()
) -> DataFrame:
    """Project shares to the published drift table schema, including any label columns present."""
    return shares_df.select(
        *leading,
        "category",
        *FREQUENCY_COLUMNS,
        "pct_latest",
        "pct_previous",
        (col("freq_latest") - col("freq_previous")).alias("freq_diff"),
        "pct_diff",
        drift_flag("pct_diff", threshold).alias("drift_flag"),
        "variable",
        *[name for name in LABEL_COLUMNS if name in shares_df.columns],
    )
