"""SCD Type 2 value histories: the validity intervals, or spells, during which each id had each value.

A spell has ``id, variable, valid_from, valid_to, feature_value, weeks_held``. ``valid_to`` is the
first week after the spell, or null while it is open.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, least, lit, max_by, when

from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.sides import week_at
from driftgauge.operators.tracing import timeline_window, build_timeline
from driftgauge.operators.unpivot import texts, variable_at
from driftgauge.snapshots import Snapshot


def find_spells(
    df: DataFrame, weeks: Sequence[Snapshot], id_column: str, variables: Sequence[str]
) -> DataFrame:
    """Find the spells in the unioned snapshots of consecutive weeks. All windows reuse the timeline's single shuffle."""
    position = col("position")
    gap_follows = ~lead(position).over(timeline_window()).eqNullSafe(position + 1)
    forward_window = timeline_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    timeline_df = (
        build_timeline(df, weeks, id_column, texts(df, variables))
        .withColumn("gap", when(gap_follows, position + 1))
        .withColumn("next_gap", F.min("gap").over(forward_window))
    )
    starts_df = value_pairs(
        timeline_df, "id", position, "next_gap", col("previous").isNull().alias("fresh")
    ).filter(col("fresh") | is_distinct_from("previous_value", "latest_value"))
    next_start = lead(position).over(Window.partitionBy("id", "slot").orderBy(position))
    return starts_df.withColumn("end", least(next_start, "next_gap")).select(
        "id",
        variable_at(variables).alias("variable"),
        week_at(weeks).alias("valid_from"),
        week_at(weeks, "end").alias("valid_to"),
        col("latest_value").alias("feature_value"),
        (col("end") - position).alias("weeks_held"),
    )


def extend_spells(
    open_spells_df: DataFrame, new_spells_df: DataFrame, next_week: date
) -> DataFrame:
    """Merge the spells still open in one week with those found from ``next_week`` onwards.

    Only spells adjacent to that boundary are shuffled. An open spell with no continuation is closed there.
    """
    starts_at_boundary = col("valid_from") == lit(next_week)
    closed_df = open_spells_df.withColumns({"valid_to": lit(next_week), "part": lit(0)})
    merged_df = (
        closed_df.unionByName(
            new_spells_df.filter(starts_at_boundary).withColumn("part", lit(1))
        )
        .groupBy("id", "variable", "feature_value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "part").alias("valid_to"),
            F.sum("weeks_held").cast("int").alias("weeks_held"),
        )
    )
    return new_spells_df.filter(~starts_at_boundary).unionByName(merged_df)


def roll_back_last_week(spells_df: DataFrame, last_week: date) -> DataFrame:
    """Roll back a history's last week: given the spells open or closed in it, return those open the week before."""
    weeks_held = col("weeks_held") - col("valid_to").isNull().cast("int")
    return spells_df.filter(col("valid_from") < lit(last_week)).withColumn(
        "weeks_held", weeks_held
    )
