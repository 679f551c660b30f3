"""Dashboard views of the latest week's transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    explode,
    lit,
    zeroifnull,
)

from driftgauge.functions.shares import percentage
from driftgauge.functions.values import (
    NULL_CATEGORY,
    TRANSITION_TYPES,
    as_category,
    as_text,
)
from driftgauge.operators.crosstab import transition_counts, transition_type_counts
from driftgauge.operators.drift import largest_shifts, pair_shares
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import variable_frame
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize

ABSENT_LABEL = "(absent)"


def feature_health_board(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_moved_pct: float = 5,
) -> DataFrame:
    """Return one row per monitored feature with its drift metrics and transition counts.

    ``masked_movement`` marks features whose shares raise no drift flag although many customers changed category.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    sides = table.sides(pair)
    shifts = largest_shifts(
        pair_shares(sides, pair.variables), ["variable"], settings.threshold
    )
    total_pairs = sum(col(transition_type) for transition_type in TRANSITION_TYPES)
    exceeds_max_moved = col("moved") * 100 > total_pairs * max_moved_pct
    return (
        variable_frame(spark, pair.variables)
        .join(shifts.drop("top_category"), "variable", "left")
        .join(
            transition_type_counts(sides, settings.id_column, pair.variables),
            "variable",
            "left",
        )
        .fillna(0, ["flagged_categories", *TRANSITION_TYPES])
        .withColumn(
            "masked_movement", (col("flagged_categories") == 0) & exceeds_max_moved
        )
    )


def crosstab_heatmap_grid(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a square, zero-filled transition matrix with totals for each feature, for use in a heatmap.

    Unlike the crosstab, this distinguishes an ``(absent)`` customer from one whose value is ``(null)``.
    """
    table = open_feature_table(spark, source)
    scope = Scope(table, settings)
    sides = table.sides(scope.pair)
    labelled = sides.withColumns(
        {name: as_category(as_text(sides.schema[name])) for name in scope.categorical}
    )
    label_columns = ["previous_label", "latest_label"]
    codebook = scope.census.codebook(scope.categorical, further_texts=[NULL_CATEGORY])
    counts = transition_counts(
        labelled, settings.id_column, scope.categorical, codebook
    )
    counts = materialize(
        counts.toDF("variable", *label_columns, "pairs").fillna(
            ABSENT_LABEL, label_columns
        )
    )
    # The cardinality range bounds the size of each collected axis.
    axes = counts.groupBy("variable").agg(
        array_union(*map(collect_set, label_columns)).alias("axis")
    )
    grid = (
        axes.withColumn("previous_label", explode("axis"))
        .select(
            "variable",
            "previous_label",
            explode("axis").alias("latest_label"),
            lit(0).alias("pairs"),
        )
        .unionByName(counts)
        .groupBy("variable", *label_columns)
        .agg(F.sum("pairs").alias("pairs"))
    )
    totals = {
        f"{side}_total": F.sum("pairs").over(
            Window.partitionBy("variable", f"{side}_label")
        )
        for side in ("previous", "latest")
    }
    return grid.withColumns(totals).withColumn(
        "pct_of_previous", zeroifnull(percentage("pairs", "previous_total"))
    )
