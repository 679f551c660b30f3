"""Reports on which columns the monitors cover, and why."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, exists, greatest, when

from driftgauge.functions.shares import sum_if
from driftgauge.functions.values import constant_array
from driftgauge.operators.cardinality import distinct_counts, estimated_distinct_counts
from driftgauge.operators.unpivot import unpivot_to_long
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import variable_frame
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source


def monitored_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the columns of the current table and both weekly snapshots, with the reason for any exclusion."""
    table = open_feature_table(spark, source)
    rules = settings.rules
    feature_name = col("feature_name")
    snapshots = {
        "in_current": table.current,
        "in_latest": table.week(settings.latest_rn),
        "in_previous": table.week(settings.previous_rn),
    }
    in_both_weeks = col("in_latest") & col("in_previous")
    included_status = when(in_both_weeks, "monitored").otherwise("skipped")
    prefixes, suffixes = (
        constant_array(affixes, "string")
        for affixes in (rules.prefixes, rules.exclude_suffixes)
    )
    status = (
        when(~col("in_current"), "not_current")
        .when(feature_name.isin(list(rules.include_columns)), included_status)
        .when(feature_name.isin(list(rules.exclude_columns)), "excluded_name")
        .when(
            ~exists(prefixes, lambda prefix: feature_name.startswith(prefix)),
            "no_prefix",
        )
        .when(
            exists(suffixes, lambda suffix: feature_name.endswith(suffix)),
            "excluded_suffix",
        )
        .otherwise(included_status)
    )
    return (
        table.column_lists(list(snapshots.values()))
        .groupBy(feature_name)
        .agg(
            *[
                bool_or(col(VERSION) == snapshot.version).alias(flag)
                for flag, snapshot in snapshots.items()
            ]
        )
        .withColumns(
            {
                "status": status,
                "crosstab_candidate": in_both_weeks
                & (feature_name != settings.id_column),
            }
        )
    )


def categorical_columns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each shared column's distinct values in both weeks exactly, and say if it is categorical."""
    return _cardinality_report(
        Scope(open_feature_table(spark, source), settings), distinct_counts
    )


def categorical_columns_approx(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each shared column's distinct values in both weeks from sketches, without shuffling values."""
    return _cardinality_report(
        Scope(open_feature_table(spark, source), settings), estimated_distinct_counts
    )


def long_format(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Turn the latest week's categorical columns into (id, variable, value) rows for drill-down."""
    table = open_feature_table(spark, source)
    scope = Scope(table, settings)
    return unpivot_to_long(
        table.rows([scope.pair.latest]),
        settings.id_column,
        scope.categorical,
        "latest_value",
    )


def _cardinality_report(
    scope: Scope, count_distinct: Callable[[DataFrame, Sequence[str], str], DataFrame]
) -> DataFrame:
    counts = count_distinct(
        scope.table.sides(scope.pair), scope.candidates, "on_latest"
    )
    candidates = variable_frame(scope.table.spark, scope.candidates)
    cardinality = greatest("distinct_latest", "distinct_previous")
    return (
        counts.unionByName(candidates, allowMissingColumns=True)
        .groupBy("variable")
        .agg(
            sum_if(col("on_latest"), "distinct").alias("distinct_latest"),
            sum_if(~col("on_latest"), "distinct").alias("distinct_previous"),
        )
        .withColumn(
            "is_categorical",
            (cardinality >= scope.settings.min_cardinality)
            & (cardinality < scope.settings.max_cardinality),
        )
    )
