"""Drift adjusted for changes in the population mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from driftgauge.functions.shares import percentage, sum_if
from driftgauge.functions.values import as_category, as_text
from driftgauge.operators.drift import side_frequencies
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.operators.raking import rake
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, texts
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source


def population_reweighting(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    mix_columns: Sequence[str] = ("ind_signup_source", "ind_age_band", "hh_region"),
    sweeps: int = 20,
) -> DataFrame:
    """Reweight the latest week's rows to the previous week's population mix to measure residual drift.

    ``pct_adjusted`` is a category's latest share after raking to the previous marginals of ``mix_columns``.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    sides = table.sides(pair)
    margins = [f"margin_{index}" for index in range(len(mix_columns))]
    rows = sides.select(
        "on_latest",
        texts(sides, pair.variables).alias("values"),
        *[
            as_category(as_text(sides.schema[name])).alias(margin)
            for name, margin in zip(mix_columns, margins)
        ],
    )
    weights = measure_frame(
        rake(rows.groupBy(margins).agg(*side_frequencies()), margins, sweeps)
    )

    counts = (
        cells(
            lookup_join(rows, weights, margins, "left"), "values", "on_latest", "weight"
        )
        .groupBy("slot", as_category("value").alias("category"))
        .agg(
            *side_frequencies(),
            sum_if(col("on_latest"), "weight").alias("freq_adjusted"),
        )
    )
    suffixes = "previous", "latest", "adjusted"
    totals = counts.groupBy("slot").agg(
        *[F.sum(f"freq_{suffix}").alias(f"total_{suffix}") for suffix in suffixes]
    )
    shares = [
        percentage(f"freq_{suffix}", f"total_{suffix}").alias(f"pct_{suffix}")
        for suffix in suffixes
    ]
    return replace_slot_with_variable(
        counts.join(broadcast(totals), "slot").select("slot", "category", *shares),
        pair.variables,
    )
