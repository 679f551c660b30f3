"""Track individual ids across snapshots.

An id is traceable in snapshots where it has exactly one row. Its rows are combined in a window, which
sorts them only after the shuffle has distributed them evenly. Aggregating arrays would also sort each
task's entire input, and a compressed file expands to many times its size. Skewed ids are kept out of
the windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    get,
    lag,
    last,
    lead,
    lit,
    transform,
    when,
    zeroifnull,
)

from driftgauge.functions.values import as_category, column
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.joins import split_skewed_keys
from driftgauge.operators.sides import snapshot_position
from driftgauge.operators.unpivot import replace_slot_with_variable
from driftgauge.snapshots import VERSION, Snapshot


def pair_ids(sides_df: DataFrame, id_column: str, values: Column) -> DataFrame:
    """Return one row per non-null id: ``id, rows_previous, rows_latest, previous, latest``.

    The last two are the ``values`` of the id's only row on that side, or null if it has none or several.
    """
    keys = ["id", "on_latest"]
    on_latest = col("on_latest")
    non_skewed_df, skewed_df = split_skewed_keys(
        _select_identified_values(sides_df, id_column, values, "on_latest"), keys
    )
    counted_df = non_skewed_df.withColumn("rows", lit(1))
    if skewed_df is not None:
        counted_df = counted_df.unionByName(
            skewed_df.groupBy(keys).agg(count("*").alias("rows")),
            allowMissingColumns=True,
        )

    # Keep the first row per id. A unique previous row sorts first, and a unique latest row sorts last.
    ordered_window = Window.partitionBy("id").orderBy(on_latest)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    side_specs = ("previous", ~on_latest, col("values")), (
        "latest",
        on_latest,
        last("values").over(full_window),
    )
    columns = []
    for side, is_on_side, side_values in side_specs:
        row_count = zeroifnull(F.sum(when(is_on_side, col("rows"))).over(full_window))
        columns += [row_count.alias(f"rows_{side}"), side_values.alias(side)]
    paired_df = counted_df.select(
        "id", *columns, lag("id").over(ordered_window).isNull().alias("is_first")
    )
    values_if_unique = {
        side: when(col(f"rows_{side}") == 1, col(side))
        for side in ("previous", "latest")
    }
    return paired_df.filter("is_first").drop("is_first").withColumns(values_if_unique)


def match_unique_ids(sides_df: DataFrame, id_column: str, values: Column) -> DataFrame:
    """Return the ids with exactly one row on each side: ``id, previous, latest``."""
    is_unique_on_both_sides = (col("rows_previous") == 1) & (col("rows_latest") == 1)
    return (
        pair_ids(sides_df, id_column, values)
        .filter(is_unique_on_both_sides)
        .select("id", "previous", "latest")
    )


def single_rows(df: DataFrame, id_column: str, values: Column, by: str) -> DataFrame:
    """Return the rows whose non-null id is unique within their ``by`` group: ``id, by, values``."""
    non_skewed_df, _ = split_skewed_keys(
        _select_identified_values(df, id_column, values, by), ["id", by]
    )
    counted_df = non_skewed_df.withColumn(
        "rows", count("*").over(Window.partitionBy("id", by))
    )
    return counted_df.filter(col("rows") == 1).drop("rows")


def build_timeline(
    df: DataFrame, weeks: Sequence[Snapshot], id_column: str, values: Column
) -> DataFrame:
    """Return ``id, position, previous, latest, following`` for each week in which an id has exactly one row.

    ``latest`` holds that week's ``values``. ``previous`` and ``following`` hold those of the
    adjacent weeks, or null if the id is not traceable there.

    All weeks share one shuffle by id. An id that is skewed in a week is not traceable in it, so
    those rows are filtered out first, keeping every window partition small.
    """

    def get_at_offset(name: str, offset: int) -> Column:
        return lead(name, offset).over(timeline_window()) if offset else col(name)

    def is_unique_in_week(offset: int) -> Column:
        week = get_at_offset("position", offset)
        return ~week.eqNullSafe(
            get_at_offset("position", offset - 1)
        ) & ~week.eqNullSafe(get_at_offset("position", offset + 1))

    def get_adjacent_values(offset: int) -> Column:
        is_adjacent = get_at_offset("position", offset) == col("position") + offset
        return when(
            is_adjacent & is_unique_in_week(offset), get_at_offset("values", offset)
        )

    non_skewed_df, _ = split_skewed_keys(
        _select_identified_values(df, id_column, values, VERSION), ["id", VERSION]
    )
    timeline_df = non_skewed_df.select("id", snapshot_position(weeks), "values").select(
        "id",
        "position",
        get_adjacent_values(-1).alias("previous"),
        col("values").alias("latest"),
        get_adjacent_values(1).alias("following"),
        is_unique_in_week(0).alias("traceable"),
    )
    return timeline_df.filter("traceable").drop("traceable")


def timeline_window() -> WindowSpec:
    """Return the window over ``build_timeline`` rows, partitioned by id and ordered by week."""
    return Window.partitionBy("id").orderBy("position")


def category_pairs(paired: DataFrame, *keep: str | Column) -> DataFrame:
    """Return the ``value_pairs`` of traced ids, with nulls replaced by the null category."""
    pairs_df = value_pairs(paired, *keep)
    return pairs_df.withColumns(
        {name: as_category(name) for name in ("previous_value", "latest_value")}
    )


def count_transitions(pairs_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count ids per distinct row of value or category pairs, as ``customers``. Self-transitions are included."""
    return replace_slot_with_variable(
        pairs_df.groupBy(pairs_df.columns).agg(count("*").alias("customers")), variables
    )


def changed_slots() -> Column:
    """Return the slots at which the ``previous`` and ``latest`` arrays differ, in ascending order."""
    slots_or_null = transform(
        "latest",
        lambda value, slot: when(~value.eqNullSafe(get("previous", slot)), slot),
    )
    return array_compact(slots_or_null)


def _select_identified_values(
    df: DataFrame, id_column: str, values: Column, by: str
) -> DataFrame:
    return df.select(column(id_column).alias("id"), by, values.alias("values")).filter(
        col("id").isNotNull()
    )
