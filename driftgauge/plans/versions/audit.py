"""Audit feature table versions for row counts, schema changes and duplicate keys."""

from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from driftgauge.functions.shares import percentage, sum_if
from driftgauge.functions.values import column, quoted, sql_array
from driftgauge.operators.drift import side_frequencies
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.operators.unpivot import cells, replace_slot_with_variable
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame
from driftgauge.sources.scratch import materialize


def monday_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """List the weekly snapshots available to a run, with the row number ``rn`` that selects each."""
    table = open_feature_table(spark, source)
    commits_per_day = Counter(commit.day for commit in table.commits)
    gap_days = {
        week: (week.day - previous_week.day).days
        for previous_week, week in pairwise(table.weeks)
    }
    weeks = metadata_frame(
        spark,
        [
            (week.day, week.version, commits_per_day[week.day], rn, gap_days.get(week))
            for rn, week in enumerate(reversed(table.weeks), start=1)
        ],
        f"week date, {VERSION} bigint, commits bigint, rn int, days_since_previous int",
    )
    row_counts = table.rows(table.weeks).groupBy(VERSION).count()
    return weeks.join(row_counts, VERSION, "left").select(
        *weeks.columns, zeroifnull("count").alias("total_rows")
    )


def schema_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the columns that each commit added, dropped or retyped, with non-null counts before and after.

    Schema changes explain skipped columns and sudden total drift. Only the changed columns and versions are read.
    """
    table = open_feature_table(spark, source)
    change_records, affected_commits = [], set()
    for (before, old_schema), (after, new_schema) in pairwise(
        table.schemas(table.commits).items()
    ):
        for name in old_schema | new_schema:
            if old_schema.get(name) != new_schema.get(name):
                change = (
                    "added"
                    if name not in old_schema
                    else "dropped" if name not in new_schema else "retyped"
                )
                change_records.append(
                    (
                        after.version,
                        before.version,
                        name,
                        change,
                        old_schema.get(name),
                        new_schema.get(name),
                    )
                )
                affected_commits |= {before, after}
    changes = metadata_frame(
        spark,
        change_records,
        f"{VERSION} bigint, previous_version bigint, feature_name string, change string, "
        "old_type string, new_type string",
    )

    changed_cols = sorted({name for _, _, name, *_ in change_records})
    per_version = table.rows(affected_commits).groupBy(
        col(VERSION).alias("counted_version")
    )
    non_null_counts = per_version.agg(
        sql_array([f"count({quoted(name)})" for name in changed_cols], "bigint").alias(
            "filled"
        )
    )
    non_null_counts = replace_slot_with_variable(
        cells(non_null_counts, "filled", "counted_version"), changed_cols
    )

    def get_non_null_count(version_col: str, type_col: str) -> Column:
        count = F.max(when(col("counted_version") == col(version_col), col("value")))
        return when(col(type_col).isNotNull(), zeroifnull(count))

    return (
        changes.join(non_null_counts, col("feature_name") == col("variable"), "left")
        .groupBy(changes.columns)
        .agg(
            get_non_null_count("previous_version", "old_type").alias("filled_before"),
            get_non_null_count(VERSION, "new_type").alias("filled_after"),
        )
    )


def snapshot_key_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each version's row count and customer id uniqueness, since duplicates distort the crosstab.

    An id is conflicting if its rows are not all identical. Full rows are compared only for duplicate
    ids, so all other rows shuffle just their key.
    """
    table = open_feature_table(spark, source)
    rows = table.rows(table.commits)
    rows = rows.select(
        VERSION, column(settings.id_column).alias("id"), struct("*").alias("content")
    )
    key_cols = [VERSION, "id"]

    # Unique ids only need to be counted, so aggregate them into one row per version before materializing.
    has_id = col("has_id")
    rows_per_id = col("rows")
    id_counts = materialize(
        rows.groupBy(key_cols)
        .agg(F.count("*").alias("rows"), col("id").isNotNull().alias("has_id"))
        .groupBy(
            VERSION, when(rows_per_id > 1, col("id")).alias("id"), has_id, rows_per_id
        )
        .agg(F.count("*").alias("ids"))
    )
    duplicate_keys = measure_frame(
        id_counts.filter(col("id").isNotNull()).select(key_cols)
    )
    distinct_rows = (
        lookup_join(rows, duplicate_keys, key_cols)
        .groupBy(*key_cols, "content")
        .count()
    )
    conflicts = (
        distinct_rows.groupBy(key_cols)
        .agg((F.count("*") > 1).alias("conflicting"))
        .drop("id")
    )
    metrics = {
        "null_id_rows": sum_if(~has_id, "rows"),
        "customers": sum_if(has_id, "ids"),
        "repeated_ids": F.count("id"),
        "conflicting_ids": count_if("conflicting"),
        "max_rows_per_id": F.max(when(has_id, rows_per_id)),
    }
    version_metrics = materialize(
        id_counts.unionByName(conflicts, allowMissingColumns=True)
        .groupBy(VERSION)
        .agg(
            F.sum(rows_per_id * col("ids")).alias("total_rows"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
    )

    versions = [commit.version for commit in table.commits]
    version_pairs = metadata_frame(
        spark,
        zip(versions, [None, *versions]),
        f"{VERSION} bigint, lower_version bigint",
    )
    previous_counts = version_metrics.select(VERSION, "total_rows").toDF(
        "lower_version", "lower_rows"
    )
    total_rows = col("total_rows")
    return (
        version_pairs.join(broadcast(version_metrics), VERSION, "left")
        .join(broadcast(previous_counts), "lower_version", "left")
        .fillna(0, ["total_rows", "lower_rows", *metrics])
        .select(
            VERSION,
            total_rows,
            when(
                col("lower_version").isNotNull(), total_rows - col("lower_rows")
            ).alias("row_change"),
            *metrics,
            ((total_rows > 0) & (total_rows == col("customers"))).alias("is_clean"),
        )
    )


def crosstab_inflating_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the duplicate ids counted more than once in this week's crosstab, with their share of all pairs.

    Duplicate keys cause join fan-out, so a few hundred rows for one id can outweigh all other customers.
    """
    table = open_feature_table(spark, source)
    sides = table.sides(table.weekly_pair(settings, variables=()))
    previous_count = col("freq_previous")
    latest_count = col("freq_latest")
    has_id = col("id").isNotNull()
    join_fanout = greatest(previous_count, lit(1)) * greatest(latest_count, lit(1))
    pair_counts = (
        sides.groupBy(column(settings.id_column).alias("id"))
        .agg(*side_frequencies())
        .withColumn(
            "pairs", when(has_id, join_fanout).otherwise(previous_count + latest_count)
        )
    )
    return pair_counts.filter(has_id & (col("pairs") > 1)).select(
        col("id").alias(settings.id_column),
        previous_count.alias("rows_previous"),
        latest_count.alias("rows_latest"),
        "pairs",
        percentage("pairs", pair_counts.agg(F.sum("pairs")).scalar()).alias(
            "pct_of_pairs"
        ),
    )
