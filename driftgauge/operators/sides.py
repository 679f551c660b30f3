"""Union snapshots into one DataFrame and tag each row with its comparison."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, lit

from driftgauge.functions.values import as_text, constant_array, item_at
from driftgauge.snapshots import VERSION, Comparison, Snapshot
from driftgauge.sources.metadata import metadata_frame

LABEL_COLUMNS = ("latest_version", "previous_version", "latest_week", "previous_week")
"""The columns that identify a comparison in the published tables."""


def union_snapshots(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union several versions of a table, filling missing columns with null.

    A column whose type differs between versions is cast to string, so that 1 and 1.0 remain
    distinct, as they appear to a consumer of the table.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            column_types[name].add(dtype)
    aligned_dfs = [
        df.withColumns(
            {
                field.name: as_text(field)
                for field in df.schema
                if len(column_types[field.name]) > 1
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def union_sides(latest_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Union any two DataFrames as the sides of a comparison, flagged by ``on_latest``."""
    return union_snapshots(
        [
            latest_df.withColumn("on_latest", lit(True)),
            previous_df.withColumn("on_latest", lit(False)),
        ]
    )


def explode_comparison_sides(
    df: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Emit each row of the unioned snapshots once per comparison side that uses its version.

    Adds ``on_latest`` and ``comparison``, the index into ``comparisons``.
    """
    version_sides = [
        (snapshot.version, index, on_latest)
        for index, comparison in enumerate(comparisons)
        for snapshot, on_latest in (
            (comparison.latest, True),
            (comparison.previous, False),
        )
    ]
    schema = f"{VERSION} bigint, comparison int, on_latest boolean"
    return df.join(
        broadcast(metadata_frame(df.sparkSession, version_sides, schema)), VERSION
    )


def comparison_frame(
    spark: SparkSession, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Return one row per ``comparison`` and ``variable`` that it covers, with the ``LABEL_COLUMNS``."""
    rows = [
        (
            index,
            variable,
            comparison.latest.version,
            comparison.previous.version,
            comparison.latest.day,
            comparison.previous.day,
        )
        for index, comparison in enumerate(comparisons)
        for variable in comparison.variables
    ]
    return metadata_frame(
        spark,
        rows,
        "comparison int, variable string, latest_version bigint, previous_version bigint, "
        "latest_week date, previous_week date",
    )


def join_comparison_labels(
    df: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Add the ``LABEL_COLUMNS`` of each row's comparison, dropping variables that it does not cover."""
    labels_df = comparison_frame(df.sparkSession, comparisons)
    return df.join(broadcast(labels_df), ["comparison", "variable"])


def with_comparison_labels(df: DataFrame, comparison: Comparison) -> DataFrame:
    """Add the ``LABEL_COLUMNS`` of one comparison."""
    versions = [
        lit(snapshot.version).cast("bigint") for snapshot in comparison.snapshots
    ]
    weeks = [lit(snapshot.day) for snapshot in comparison.snapshots]
    return df.withColumns(dict(zip(LABEL_COLUMNS, versions + weeks)))


def snapshot_position(snapshots: Sequence[Snapshot]) -> Column:
    """Return ``position``: the 0-based index of a row's version in ``snapshots``."""
    versions = constant_array([snapshot.version for snapshot in snapshots], "bigint")
    return (array_position(versions, col(VERSION)) - 1).cast("int").alias("position")


def week_at(
    snapshots: Sequence[Snapshot], position: str | Column = "position"
) -> Column:
    """Return the week of the snapshot at ``position``, or null past the last snapshot."""
    return item_at([snapshot.day for snapshot in snapshots], position, "date")
