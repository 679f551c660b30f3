"""Category-level analyses: lifecycle, spelling variants and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, pmod, struct, when

from driftgauge.functions.shares import sum_if
from driftgauge.functions.spelling import normalize_text
from driftgauge.functions.values import item_at
from driftgauge.operators.drift import FREQUENCY_COLUMNS, side_frequencies
from driftgauge.operators.sides import snapshot_position, week_at
from driftgauge.operators.unpivot import (
    cells,
    replace_slot_with_variable,
    texts,
    variable_at,
)
from driftgauge.plans.views import get_version_counts
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize

MAX_TRACKED_VALUES = 5_000
"""The size of a frequent-items sketch. Keeps its count error below 0.05% of the rows it processes."""

SKETCH_LANES = 16
"""Values are hashed to this many sketches per week and variable, so that no task has to merge them all."""


def category_lifecycle(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track when each value first and last appeared, to catch new and vanished values too rare to be flagged."""
    table = open_feature_table(spark, source)
    weeks = table.weeks
    latest_position = len(table.weeks) - 1
    counts_df = get_version_counts(
        table, weeks, table.monitored(settings.rules, weeks)
    ).withColumnRenamed("value", "category")
    first_seen = F.min("position")
    last_seen = F.max("position")
    weeks_seen = count("*")
    status = (
        when(last_seen < latest_position, "vanished")
        .when(first_seen == latest_position, "new")
        .when(weeks_seen <= last_seen - first_seen, "intermittent")
        .otherwise("steady")
    )
    return (
        counts_df.filter(col("category").isNotNull())
        .withColumn("position", snapshot_position(weeks))
        .groupBy("variable", "category")
        .agg(
            week_at(weeks, first_seen).alias("first_week"),
            week_at(weeks, last_seen).alias("last_week"),
            weeks_seen.alias("weeks_seen"),
            F.max("freq").alias("peak_rows"),
            sum_if(col("position") == latest_position, "freq").alias("latest_rows"),
            status.alias("status"),
        )
    )


def category_spelling_variants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find categories that differ only in case, whitespace or Unicode form, with each group's most frequent spelling."""
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    sides_df = table.sides(comparison)
    counts_df = (
        cells(sides_df, texts(sides_df, comparison.variables), "on_latest")
        .filter(col("value").isNotNull())
        .groupBy("slot", col("value").alias("spelling"))
        .agg(*side_frequencies())
    )
    spellings_df = materialize(
        replace_slot_with_variable(counts_df, comparison.variables).withColumn(
            "normal_form", normalize_text("spelling")
        )
    )
    most_frequent_spelling = F.min(
        struct(-(col("freq_latest") + col("freq_previous")), "spelling")
    ).spelling
    variant_groups_df = (
        spellings_df.groupBy("variable", "normal_form")
        .agg(
            most_frequent_spelling.alias("main_spelling"), count("*").alias("variants")
        )
        .filter(col("variants") > 1)
    )
    return spellings_df.join(variant_groups_df, ["variable", "normal_form"]).select(
        "variable", "spelling", "normal_form", *FREQUENCY_COLUMNS, "main_spelling"
    )


def heavy_categories_approx(
    spark: SparkSession,
    source: Source,
    variables: Sequence[str] = ("hh_postcode", "ind_employer"),
    min_pct: float = 0.45,
) -> DataFrame:
    """Track the frequent values of features whose cardinality is too high for a full drift table.

    For each week, lists the values whose estimated count is at least ``min_pct`` percent of all rows.
    Each task keeps frequent-items sketches of bounded size, and only those are shuffled.
    """
    table = open_feature_table(spark, source)
    snapshots_df = table.rows(table.weeks)
    top_k = 2 * math.ceil(
        100 / min_pct
    )  # More than the number of values that can reach min_pct.
    top_values_df = (
        cells(
            snapshots_df, texts(snapshots_df, variables), snapshot_position(table.weeks)
        )
        .filter(col("value").isNotNull())
        .groupBy("position", "slot", pmod(F.hash("value"), lit(SKETCH_LANES)))
        .agg(expr(f"approx_top_k(value, {top_k}, {MAX_TRACKED_VALUES})").alias("top"))
        .select("position", "slot", inline("top"))
    )
    return top_values_df.select(
        week_at(table.weeks).alias("week"),
        variable_at(variables).alias("variable"),
        col("item").alias("category"),
        col("count").alias("estimated_rows"),
        item_at(
            [table.week_sizes[week] for week in table.weeks], "position", "bigint"
        ).alias("total_rows"),
    ).filter(col("estimated_rows") * 100 >= col("total_rows") * min_pct)
