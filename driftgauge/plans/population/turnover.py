"""Customer turnover and overlap between weeks. A customer is a non-null id with at least one row in a week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    max_by,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from driftgauge.functions.shares import sum_if
from driftgauge.functions.values import column, constant_array
from driftgauge.operators.sides import snapshot_position, week_at
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION, Snapshot
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.scratch import scratch_folder
from driftgauge.sources.tables import open_table

SKETCH_PRECISION = 14
"""Each weekly theta sketch retains about 2**14 hashes, for a relative standard error of 0.8%."""


def population_turnover(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new, retained, returning and lost customers per week.

    Customers are pre-aggregated by the set of weeks in which they are present.
    """
    table = open_feature_table(spark, source)
    presence_patterns = (
        _select_weekly_ids(table, table.weeks, settings.id_column)
        .groupBy("id")
        .agg(sort_array(collect_set("position")).alias("weeks"))
        .groupBy("weeks")
        .agg(count("*").alias("alike"))
    )
    # A zero-count pattern guarantees an output row for every week, even if the table is empty.
    empty_pattern = metadata_frame(spark, [([], 0)], "weeks array<int>, alike bigint")
    positions = constant_array(range(len(table.weeks)), "int")

    position = col("position")
    is_present = array_contains("weeks", position)
    was_present = array_contains("weeks", position - 1)
    is_first_week = array_min("weeks") == position
    conditions = {
        "customers": is_present,
        "retained": is_present & was_present,
        "first_seen": is_first_week,
        "returned": is_present & ~was_present & ~is_first_week,
        "lost": was_present & ~is_present,
        "lost_for_good": array_max("weeks") == position - 1,
    }
    return (
        presence_patterns.union(empty_pattern)
        .withColumn("position", explode(positions))
        .groupBy(week_at(table.weeks).alias("week"))
        .agg(
            *[
                sum_if(condition, "alike").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def population_overlap_approx(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    sketch_table: str | None = None,
) -> DataFrame:
    """Estimate the customer overlap of every pair of weeks, using one theta sketch per week.

    Sketches are appended to ``sketch_table`` incrementally, so later runs read only the new weeks.
    The result is computed from the sketches alone, so it also covers deleted snapshots.
    """
    table = open_feature_table(spark, source)
    sketch_store = open_table(
        spark, sketch_table or scratch_folder(spark, "population_sketches")
    )
    stored_versions = (
        {
            version
            for (version,) in collect_metadata(sketch_store.read().select(VERSION))
        }
        if sketch_store.exists()
        else ()
    )
    new_weeks = [week for week in table.weeks if week.version not in stored_versions]
    sketch_store.append(
        _select_weekly_ids(table, new_weeks, settings.id_column)
        .groupBy(VERSION, "position")
        .agg(theta_sketch_agg("id", SKETCH_PRECISION).alias("sketch"))
        .select(week_at(new_weeks).alias("week"), VERSION, "sketch")
    )
    return estimate_weekly_overlap(sketch_store.read())


def estimate_weekly_overlap(sketches: DataFrame) -> DataFrame:
    """For every pair of weeks, estimate the distinct customers in each week, their union and their intersection.

    ``sketches`` has columns ``week, table_version, sketch``. If a week was reloaded, its latest version is used.
    """
    latest_sketches = sketches.groupBy("week").agg(max_by("sketch", VERSION))
    weeks = constant_array(
        {row.week for row in collect_metadata(sketches.select("week"))}, "date"
    )
    older_sketches = latest_sketches.toDF("older_week", "older").withColumn(
        "newer_week", explode(F.filter(weeks, lambda week: week > col("older_week")))
    )

    def estimate_customers(sketch: str | Column, prefix: str) -> Column:
        return theta_sketch_estimate(sketch).alias(f"{prefix}_customers")

    return older_sketches.join(
        latest_sketches.toDF("newer_week", "newer"), "newer_week"
    ).select(
        "older_week",
        "newer_week",
        estimate_customers("older", "older"),
        estimate_customers("newer", "newer"),
        estimate_customers(theta_union("older", "newer", SKETCH_PRECISION), "either"),
        estimate_customers(theta_intersection("older", "newer"), "shared"),
    )


def _select_weekly_ids(
    table: FeatureTable, weeks: Sequence[Snapshot], id_column: str
) -> DataFrame:
    return (
        table.rows(weeks)
        .select(column(id_column).alias("id"), VERSION, snapshot_position(weeks))
        .dropna(subset="id")
    )
