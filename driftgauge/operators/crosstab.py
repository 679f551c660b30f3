"""Transition crosstabs: counts of how each id's values changed between snapshots.

Results are equivalent to a full outer join on the id: unmatched rows pair with null, null ids never
match, and an id with m previous and n latest rows produces m * n pairs. There are two execution paths:

- Non-skewed ids are joined in wide format, so each id is shuffled once rather than once per variable.
- Skewed ids are pre-aggregated to value counts, which are multiplied to get pair counts. An id with
  a third of all rows, including the null id, costs no more per row than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    nvl2,
    posexplode,
    size,
    struct,
    when,
)

from driftgauge.functions.shares import (
    CROSSTAB_DECIMAL_PLACES,
    rounded_percentage,
    sum_if,
)
from driftgauge.functions.values import (
    TRANSITION_TYPES,
    column,
    item_at,
    transition_type,
)
from driftgauge.operators.cardinality import CardinalityProfile
from driftgauge.operators.codebook import Codebook
from driftgauge.operators.drift import side_frequencies
from driftgauge.operators.joins import split_skewed_keys
from driftgauge.operators.sides import (
    LABEL_COLUMNS,
    join_comparison_labels,
    explode_comparison_sides,
    snapshot_position,
)
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, texts
from driftgauge.snapshots import (
    VERSION,
    Comparison,
    distinct_snapshots,
    distinct_variables,
)

MAX_JOINED_ROWS = 16
"""Ids with more rows than this across both sides are pre-aggregated to avoid join fan-out."""

CELL_COLUMNS = ("slot", "previous_value", "latest_value")


def transition_counts(
    sides_df: DataFrame,
    id_column: str,
    variables: Sequence[str],
    codebook: Codebook | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count row pairs per crosstab cell, returning ``*by, variable, previous_value, latest_value, count``.

    Intended for categorical variables, since the number of cells can grow quadratically with cardinality.
    With a ``codebook``, the join shuffles about one byte per value instead of the full string.
    """
    pairs_df, value_counts_df = _match_rows_by_id(
        sides_df,
        id_column,
        (codebook.encode if codebook else texts)(sides_df, variables),
        by,
    )
    return _count_cells(pairs_df, value_counts_df, variables, codebook, by)


def transition_type_counts(
    sides_df: DataFrame, id_column: str, variables: Sequence[str]
) -> DataFrame:
    """Count row pairs per ``variable``, with one column per transition type. Supports any cardinality."""
    pairs_df, value_counts_df = _match_rows_by_id(
        sides_df, id_column, texts(sides_df, variables), by=()
    )
    counts_df = pairs_df.withColumn("type", transition_type()).select(
        "slot",
        *[
            (col("type") == type_name).cast("bigint").alias(type_name)
            for type_name in TRANSITION_TYPES
        ],
    )
    if value_counts_df is not None:
        counts_df = counts_df.unionByName(
            _count_types_from_frequencies(value_counts_df)
        )
    totals_df = counts_df.groupBy("slot").agg(
        *[F.sum(type_name).alias(type_name) for type_name in TRANSITION_TYPES]
    )
    return replace_slot_with_variable(totals_df, variables)


def compared_transitions(
    df: DataFrame,
    id_column: str,
    comparisons: Sequence[Comparison],
    profile: CardinalityProfile,
) -> DataFrame:
    """Compute labelled transition counts and percentages for multiple comparisons of unioned snapshots in one join."""
    variables = distinct_variables(comparisons)
    sides_df = _compared_sides(df, comparisons)
    counts_df = transition_counts(
        sides_df, id_column, variables, profile.codebook(variables), by=["comparison"]
    )
    return join_comparison_labels(
        with_percentages(counts_df, by=["comparison"]), comparisons
    )


def successive_transitions(
    df: DataFrame,
    id_column: str,
    comparisons: Sequence[Comparison],
    profile: CardinalityProfile,
) -> DataFrame:
    """Compute ``compared_transitions`` for consecutive snapshots, oldest first, shuffling each row once for both sides."""
    snapshots = distinct_snapshots(comparisons)
    variables = distinct_variables(comparisons)
    by = ["comparison"]
    snapshots.sort(key=lambda snapshot: snapshot.version)
    codebook = profile.codebook(variables)
    values = (codebook.encode if codebook else texts)(df, variables)
    indexed_df = df.select(
        column(id_column).alias("id"),
        values.alias("values"),
        VERSION,
        snapshot_position(snapshots),
    )
    non_skewed_df, skewed_df = split_skewed_keys(
        indexed_df, ["id"], nvl2("id", lit(MAX_JOINED_ROWS + len(snapshots)), lit(0))
    )

    id_window = Window.partitionBy("id").orderBy("position")
    position = col("position")
    previous_values = (
        collect_list("values").over(id_window.rangeBetween(-1, -1)).alias("earlier")
    )
    missing_in_next = (count("*").over(id_window.rangeBetween(1, 1)) == 0).alias(
        "leaves"
    )
    # Pair each row with its id's rows in the previous snapshot, and with null if the id is missing from the next one.
    row_pairs = expr(
        """transform(if(size(earlier) = 0, array(NULL), earlier),
                     row -> (position AS at, row AS previous, values AS latest))
        || if(leaves, array((position + 1 AS at, values AS previous, NULL AS latest)), array())"""
    )
    index_by_latest = {
        comparison.latest: index for index, comparison in enumerate(comparisons)
    }
    comparison_index = item_at(
        [index_by_latest.get(snapshot, -1) for snapshot in snapshots], "at", "int"
    ).alias("comparison")
    paired_df = non_skewed_df.select(
        position, "values", previous_values, missing_in_next
    ).select(inline(row_pairs))
    paired_df = paired_df.select(comparison_index, "previous", "latest").filter(
        col("comparison") >= 0
    )

    variable_mask = [
        name in comparison.variables for comparison in comparisons for name in variables
    ]
    is_compared = item_at(
        variable_mask, col("comparison") * len(variables) + col("slot"), "boolean"
    )
    value_counts_df = (
        None
        if skewed_df is None
        else count_values_by_id(
            explode_comparison_sides(skewed_df, comparisons), by
        ).filter(is_compared)
    )
    counts_df = _count_cells(
        value_pairs(paired_df, *by).filter(is_compared),
        value_counts_df,
        variables,
        codebook,
        by,
    )
    return join_comparison_labels(with_percentages(counts_df, by), comparisons)


def with_percentages(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``pct_of_previous`` and ``pct_of_latest``, the row and column percentages of each crosstab cell."""

    def percentage_of_side(side: str) -> Column:
        total = F.sum("count").over(
            Window.partitionBy(*by, "variable", f"{side}_value")
        )
        return rounded_percentage("count", total, CROSSTAB_DECIMAL_PLACES)

    return counts.withColumns(
        {f"pct_of_{side}": percentage_of_side(side) for side in ("previous", "latest")}
    )


def format_crosstab(
    percentages_df: DataFrame, leading: Sequence[str] = ()
) -> DataFrame:
    """Project cells to the published crosstab schema, including any label columns present."""
    return percentages_df.select(
        *leading,
        "variable",
        "previous_value",
        "latest_value",
        "count",
        *[name for name in LABEL_COLUMNS if name in percentages_df.columns],
        "pct_of_previous",
        transition_type().alias("transition_type"),
        "pct_of_latest",
    )


def value_pairs(paired: DataFrame, *keep: str | Column) -> DataFrame:
    """Explode the ``previous`` and ``latest`` arrays, either of which may be null, into ``CELL_COLUMNS`` rows."""
    exploded_df = paired.select(
        "*", posexplode(coalesce("latest", "previous")).alias("slot", "either")
    )
    return exploded_df.select(
        *keep,
        "slot",
        get("previous", "slot").alias("previous_value"),
        get("latest", "slot").alias("latest_value"),
    )


def count_values_by_id(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``id, on_latest, values`` rows to ``*by, id, lone_side, slot, value, freq_latest, freq_previous``.

    ``lone_side`` is set only for null ids. It puts each side in a separate group so that null ids never match.
    """
    null_id_side = when(col("id").isNull(), col("on_latest")).alias("lone_side")
    unpivoted_df = cells(df, "values", *by, "id", null_id_side, "on_latest")
    return unpivoted_df.groupBy(*by, "id", "lone_side", "slot", "value").agg(
        *side_frequencies()
    )


def expand_value_counts(
    value_counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Expand value counts into the pairs a join would produce, as unaggregated ``*by, *CELL_COLUMNS, count`` rows.

    Each group holds one entry per distinct value of one variable, regardless of the id's row count.
    """
    null_histogram = array(struct(lit(None).alias("value"), lit(1).alias("rows")))

    def build_histogram(side: str) -> Column:
        frequency = col(f"freq_{side}")
        entries = collect_list(
            when(frequency > 0, struct("value", frequency.alias("rows")))
        )
        return when(size(entries) > 0, entries).otherwise(null_histogram).alias(side)

    return (
        _group_by_match_key(value_counts_df, by)
        .agg(build_histogram("previous"), build_histogram("latest"))
        .withColumn("previous", explode("previous"))
        .withColumn("latest", explode("latest"))
        .select(
            *by,
            "slot",
            col("previous.value").alias("previous_value"),
            col("latest.value").alias("latest_value"),
            (col("previous.rows") * col("latest.rows")).alias("count"),
        )
    )


def join_value_counts(value_counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``expand_value_counts`` with a sort-merge join, which can spill to disk and so supports any cardinality."""
    join_keys = [*by, "id", "slot"]
    previous_df, latest_df = (
        value_counts_df.filter(col(f"freq_{side}") > 0).select(
            *join_keys, col("value").alias(f"{side}_value"), f"freq_{side}"
        )
        for side in ("previous", "latest")
    )
    pair_count = coalesce("freq_previous", lit(1)) * coalesce("freq_latest", lit(1))
    return previous_df.join(latest_df.hint("merge"), join_keys, "full").select(
        *by, *CELL_COLUMNS, pair_count.alias("count")
    )


def _compared_sides(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Apply ``explode_comparison_sides`` and null out each comparison's unused variables, which may be high-cardinality."""
    masked_columns = {}
    for name in distinct_variables(comparisons):
        excluded_indices = [
            index
            for index, comparison in enumerate(comparisons)
            if name not in comparison.variables
        ]
        if excluded_indices:
            masked_columns[name] = when(
                ~col("comparison").isin(excluded_indices), column(name)
            )
    return explode_comparison_sides(df, comparisons).withColumns(masked_columns)


def _count_cells(
    pairs_df: DataFrame,
    value_counts_df: DataFrame | None,
    variables: Sequence[str],
    codebook: Codebook | None,
    by: Sequence[str],
) -> DataFrame:
    weighted_df = pairs_df.withColumn("count", lit(1))
    if value_counts_df is not None:
        weighted_df = weighted_df.unionByName(expand_value_counts(value_counts_df, by))
    counts_df = replace_slot_with_variable(
        weighted_df.groupBy(*by, *CELL_COLUMNS).agg(F.sum("count").alias("count")),
        variables,
    )
    return (
        counts_df.withColumns(
            {side: codebook.decode(side) for side in CELL_COLUMNS[1:]}
        )
        if codebook
        else counts_df
    )


def _match_rows_by_id(
    sides_df: DataFrame, id_column: str, values: Column, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return value pairs for non-skewed ids and value counts for skewed ids (None if there are none)."""
    join_keys = [*by, "id"]
    on_latest = col("on_latest")
    keyed_df = sides_df.select(
        *by, column(id_column).alias("id"), on_latest, values.alias("values")
    )
    non_skewed_df, skewed_df = split_skewed_keys(
        keyed_df, join_keys, when(col("id").isNotNull(), MAX_JOINED_ROWS)
    )

    previous_df = non_skewed_df.filter(~on_latest).select(
        *join_keys, col("values").alias("previous")
    )
    latest_df = non_skewed_df.filter(on_latest).select(
        *join_keys, col("values").alias("latest")
    )
    return value_pairs(previous_df.join(latest_df, join_keys, "full"), *by), (
        None if skewed_df is None else count_values_by_id(skewed_df, by)
    )


def _group_by_match_key(value_counts_df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group value counts by join key and variable, keeping the two sides separate for null ids."""
    return value_counts_df.groupBy(*by, "id", "lone_side", "slot")


def _count_types_from_frequencies(value_counts_df: DataFrame) -> DataFrame:
    """Count each id's pairs per transition type from five sums, without building crosstab cells."""
    has_value = col("value").isNotNull()
    equal_pairs = col("freq_previous") * col("freq_latest")
    sums_df = _group_by_match_key(
        value_counts_df.withColumn("equal_pairs", equal_pairs), by=()
    ).agg(
        sum_if(has_value, "equal_pairs").alias("stayed"),
        sum_if(has_value, "freq_previous").alias("had"),
        sum_if(has_value, "freq_latest").alias("has"),
        # As in an outer join, an empty side counts as a single row of nulls.
        greatest(F.sum("freq_previous"), lit(1)).alias("before"),
        greatest(F.sum("freq_latest"), lit(1)).alias("after"),
    )
    previous_non_nulls = col("had")
    latest_non_nulls = col("has")
    previous_nulls = col("before") - previous_non_nulls
    latest_nulls = col("after") - latest_non_nulls
    return sums_df.select(
        "slot",
        "stayed",
        (previous_non_nulls * latest_non_nulls - col("stayed")).alias("moved"),
        (previous_nulls * latest_non_nulls).alias("new_in_latest"),
        (previous_non_nulls * latest_nulls).alias("missing_in_latest"),
        (previous_nulls * latest_nulls).alias("both_null"),
    )
