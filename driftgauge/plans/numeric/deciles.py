"""Drift and transition monitors for numeric features, binned by exact deciles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    max_by,
    min_by,
    posexplode,
    when,
)

from driftgauge.functions.shares import percentage
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.drift import flag_shares, side_frequencies, with_totals
from driftgauge.operators.ranks import Distribution, quantile_rank
from driftgauge.operators.tracing import match_unique_ids
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, numbers
from driftgauge.settings import DEFAULTS, RAW_NUMERIC_COLUMNS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize

BANDS = 10


def score_band_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variables: Sequence[str] = RAW_NUMERIC_COLUMNS,
) -> DataFrame:
    """Apply the drift threshold to raw values and scores, binned by the previous week's deciles.

    Band 0 holds the values that are null, NaN or infinite.
    """
    table = open_feature_table(spark, source)
    values = cells(
        table.sides(table.weekly_pair(settings, variables)),
        numbers(variables),
        "on_latest",
    )
    cut_points = broadcast(_decile_cuts(values.filter(~col("on_latest")), ["slot"]))
    band = when(col("value").isNull(), 0).otherwise(_assign_band("value", "picked"))
    counts = (
        values.join(cut_points, "slot", "left")
        .groupBy("slot", band.alias("band"))
        .agg(*side_frequencies())
    )
    return flag_shares(
        with_totals(replace_slot_with_variable(counts, variables)),
        ["variable", "band"],
        settings.threshold,
    )


def score_decile_migration(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variables: Sequence[str] = RAW_NUMERIC_COLUMNS,
) -> DataFrame:
    """Count customer transitions between the deciles of each score, ranking each week independently.

    A uniform shift keeps all customers on the diagonal, while a change in rank order does not.
    """
    table = open_feature_table(spark, source)
    customers = match_unique_ids(
        table.sides(table.weekly_pair(settings, variables)),
        settings.id_column,
        numbers(variables),
    )
    pairs = value_pairs(materialize(customers.drop("id"))).dropna()
    values = pairs.select(
        "slot",
        posexplode(array("previous_value", "latest_value")).alias("side", "value"),
    )
    cut_points = (
        _decile_cuts(values, ["slot", "side"])
        .groupBy("slot")
        .agg(
            min_by("picked", "side").alias("previous_cuts"),
            max_by("picked", "side").alias("latest_cuts"),
        )
    )
    deciles = [
        _assign_band(f"{side}_value", f"{side}_cuts").alias(f"{side}_decile")
        for side in ("previous", "latest")
    ]
    counts = (
        pairs.join(broadcast(cut_points), "slot")
        .groupBy("slot", *deciles)
        .agg(count("*").alias("customers"))
    )
    previous_total = F.sum("customers").over(
        Window.partitionBy("variable", "previous_decile")
    )
    return replace_slot_with_variable(counts, variables).withColumn(
        "pct_of_previous", percentage("customers", previous_total)
    )


def _decile_cuts(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the decile cut points of each group as ``*group_keys, picked``.

    The n-th cut point is the smallest value with at least n tenths of the values at or below it.
    """
    return Distribution.of(values, group_keys).values_at(
        lambda total: [
            quantile_rank(total, decile, BANDS) for decile in range(1, BANDS)
        ]
    )


def _assign_band(value_column: str, cuts_column: str) -> Column:
    """Return 1 plus the number of cut points strictly below the value, so that ties share a band."""
    return 1 + expr(
        " + ".join(
            f"if({cuts_column}[{index}] < {value_column}, 1, 0)"
            for index in range(BANDS - 1)
        )
    )
