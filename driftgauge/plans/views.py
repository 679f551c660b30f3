"""Intermediate DataFrames shared by multiple jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col
from pyspark.sql.types import LongType, StructField

from driftgauge.functions.shares import DRIFT_DECIMAL_PLACES
from driftgauge.functions.values import as_category, sql_array
from driftgauge.operators.drift import compared_shares, version_counts
from driftgauge.operators.sides import join_comparison_labels
from driftgauge.operators.tracing import (
    category_pairs,
    count_transitions,
    match_unique_ids,
    build_timeline,
)
from driftgauge.operators.unpivot import texts
from driftgauge.settings import Settings
from driftgauge.snapshots import (
    VERSION,
    Comparison,
    Snapshot,
    distinct_snapshots,
    distinct_variables,
)
from driftgauge.sources.feature_table import FeatureTable
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.outputs import upsert
from driftgauge.sources.scratch import materialize
from driftgauge.sources.tables import open_table


def variable_frame(spark: SparkSession, variables: Sequence[str]) -> DataFrame:
    """Return one row per ``variable``, so that reports include variables with no rows to count."""
    return metadata_frame(spark, [(name,) for name in variables], "variable string")


def get_version_counts(
    table: FeatureTable, snapshots: Sequence[Snapshot], variables: Sequence[str]
) -> DataFrame:
    """Return the snapshots' ``version_counts``, using the ``value_counts`` table as a cache if configured.

    Versions are immutable, so only the counts missing from the cache are computed and upserted.
    """
    if not table.inputs.value_counts:
        return version_counts(table.rows(snapshots), variables)
    cache_table = open_table(
        table.spark, table.inputs.value_counts, StructField(VERSION, LongType())
    )
    key_columns = [VERSION, "variable"]
    is_requested = col(VERSION).isin(
        [snapshot.version for snapshot in snapshots]
    ) & col("variable").isin(list(variables))
    cached_keys = (
        set(
            collect_metadata(
                cache_table.read().filter(is_requested).select(key_columns).distinct()
            )
        )
        if cache_table.exists()
        else ()
    )
    cache_misses = [
        (snapshot, name)
        for snapshot in snapshots
        for name in variables
        if (snapshot.version, name) not in cached_keys
    ]
    if cache_misses or not cached_keys:
        counts_df = version_counts(
            table.rows({snapshot for snapshot, _ in cache_misses}),
            sorted({name for _, name in cache_misses}),
        )
        upsert(cache_table, materialize(counts_df), key_columns)
    return cache_table.read().filter(is_requested)


def get_compared_shares(
    table: FeatureTable, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return the ``compared_shares`` for the comparisons, reading each snapshot only once."""
    return compared_shares(
        get_version_counts(
            table, distinct_snapshots(comparisons), distinct_variables(comparisons)
        ),
        comparisons,
    )


def weekly_drift(table: FeatureTable, settings: Settings) -> DataFrame:
    """Compare category shares between consecutive non-empty weeks."""
    return get_compared_shares(
        table, table.successive_pairs(table.filled_weeks, settings.rules)
    )


def share_series(
    table: FeatureTable, settings: Settings, min_peak_pct: float = 0
) -> DataFrame:
    """Return ``variable, category, series``, with each category's unrounded percentage per non-empty week.

    Includes the monitored columns present in all those weeks, and the categories whose share is at least
    ``min_peak_pct`` in any of them. The share is 0 for weeks in which the category does not occur.
    """
    weeks = table.filled_weeks
    counts_df = get_version_counts(table, weeks, table.monitored(settings.rules, weeks))
    share_exprs = [
        f"sum(if({VERSION} = {week.version}, freq, 0)) / {table.week_sizes[week]} * 100"
        for week in weeks
    ]
    counts_by_category = counts_df.groupBy(
        "variable", as_category("value").alias("category")
    )
    series_df = counts_by_category.agg(sql_array(share_exprs, "double").alias("series"))
    return series_df.filter(
        F.round(array_max("series"), DRIFT_DECIMAL_PLACES) >= min_peak_pct
    )


def traced_customers(
    table: FeatureTable, comparison: Comparison, id_column: str
) -> DataFrame:
    """Match customers across a comparison's snapshots using ``match_unique_ids``, with variables cast to strings."""
    snapshots_df = table.sides(comparison)
    return match_unique_ids(
        snapshots_df, id_column, texts(snapshots_df, comparison.variables)
    )


def customer_timeline(
    table: FeatureTable, variables: Sequence[str], id_column: str
) -> DataFrame:
    """Run ``build_timeline`` over all weeks, with the variables cast to strings."""
    snapshots_df = table.rows(table.weeks)
    return build_timeline(
        snapshots_df, table.weeks, id_column, texts(snapshots_df, variables)
    )


def count_weekly_transitions(
    table: FeatureTable,
    settings: Settings,
    unpack: Callable[..., DataFrame] = category_pairs,
) -> DataFrame:
    """Count matched customers per pair of consecutive weeks, monitored variable and category transition.

    Columns: ``comparison`` (0 for the oldest pair), ``variable, previous_value, latest_value,
    customers`` and the comparison labels. Pass ``value_pairs`` as ``unpack`` to preserve nulls.
    """
    comparisons = table.successive_pairs(table.weeks, settings.rules)
    variables = distinct_variables(comparisons)
    matched_df = customer_timeline(table, variables, settings.id_column).filter(
        col("previous").isNotNull()
    )
    pairs_df = unpack(matched_df, (col("position") - 1).alias("comparison"))
    return join_comparison_labels(count_transitions(pairs_df, variables), comparisons)
