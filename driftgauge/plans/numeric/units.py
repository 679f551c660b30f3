"""Detection of unit changes in numeric features, such as values suddenly reported in thousands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, posexplode, rint, struct, when

from driftgauge.functions.shares import rounded_percentage
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.sides import week_at
from driftgauge.operators.tracing import build_timeline
from driftgauge.operators.unpivot import category_array, numbers, variable_at
from driftgauge.settings import DEFAULTS, RAW_NUMERIC_COLUMNS, SEGMENT_COLUMNS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source


def numeric_unit_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    variables: Sequence[str] = RAW_NUMERIC_COLUMNS,
    segment_columns: Sequence[str] = SEGMENT_COLUMNS,
    tolerance: float = 0.05,
    min_customers: int = 10,
) -> DataFrame:
    """Find the weeks and segments in which many customers' values were rescaled by the same power of ten.

    An error limited to one segment barely affects the median, but shows in per-customer ratios. Customers
    are ``compared`` if they can be matched by id and have positive values in both weeks. A ratio counts
    towards a ``power_of_ten`` if its log10 is within ``tolerance`` of that exponent. A power is reported
    when its share of the compared customers exceeds the threshold.
    """
    table = open_feature_table(spark, source)
    rows = table.rows(table.weeks)
    values = struct(
        numbers(variables).alias("numbers"),
        category_array(rows, segment_columns).alias("segments"),
    )
    matched = build_timeline(rows, table.weeks, settings.id_column, values).select(
        "position",
        posexplode("latest.segments").alias("breakdown", "segment"),
        *[col(side).numbers.alias(side) for side in ("previous", "latest")],
    )

    segment_keys = ["position", "breakdown", "segment"]
    group_keys = [*segment_keys, "slot"]
    log_ratio = log10("latest_value") - log10("previous_value")
    exponent = when(
        F.abs(log_ratio - rint(log_ratio)) <= tolerance, rint(log_ratio).cast("int")
    )
    return (
        value_pairs(matched, *segment_keys)
        .filter((col("previous_value") > 0) & (col("latest_value") > 0))
        .groupBy(*group_keys, exponent.alias("power_of_ten"))
        .agg(count("*").alias("customers"))
        .select(
            week_at(table.weeks).alias("latest_week"),
            variable_at(variables).alias("variable"),
            variable_at(segment_columns, "breakdown").alias("segment_by"),
            "segment",
            "power_of_ten",
            "customers",
            F.sum("customers").over(Window.partitionBy(group_keys)).alias("compared"),
        )
        .withColumn("pct_rescaled", rounded_percentage("customers", "compared"))
        .filter((col("power_of_ten") != 0) & (col("customers") >= min_customers))
        .filter(col("pct_rescaled") > settings.threshold)
    )
