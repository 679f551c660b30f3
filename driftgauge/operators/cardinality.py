"""Distinct counts for multiple columns in a single pass."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, transform, when

from driftgauge.functions.values import (
    constant_array,
    equality_key_sql,
    is_nested,
    has_exact_text_form,
    quoted,
    sql_array,
)
from driftgauge.operators.codebook import Codebook
from driftgauge.operators.unpivot import cells, replace_slot_with_variable
from driftgauge.sources.metadata import collect_metadata

SKETCH_PRECISION = 12
"""HyperLogLog precision: 2**12 registers per column give a relative standard error of 1.6%."""

PROBE_ROWS = 1_000
"""Number of rows sampled to detect high-cardinality columns early. Affects performance only, not results."""

MAX_LISTED_VALUES = 200
"""Maximum distinct values retained per column for building a codebook. Columns with more are only counted."""


def distinct_counts(rows: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return exact non-null distinct counts as ``by, variable, distinct``, omitting all-null columns."""
    grouped = _unpivot_non_null_values(rows, columns, by).groupBy(by, "slot")
    return replace_slot_with_variable(
        grouped.agg(count_distinct("value").alias("distinct")), columns
    )


def estimated_distinct_counts(
    rows: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Approximate ``distinct_counts`` with a HyperLogLog sketch per column, without exploding rows or shuffling values."""

    def build_estimate_sql(name: str) -> str:
        # Hash values because the sketch skips empty strings. Hashing ignores nulls in arrays, so stringify nested values.
        value_sql = (
            equality_key_sql(rows.schema[name])
            if is_nested(rows.schema[name])
            else quoted(name)
        )
        hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({value_sql}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_PRECISION}))"

    estimates_df = rows.groupBy(by).agg(
        sql_array(map(build_estimate_sql, columns), "bigint").alias("estimates")
    )
    nonzero_df = cells(estimates_df, "estimates", by).filter(col("value") > 0)
    return replace_slot_with_variable(
        nonzero_df.withColumnRenamed("value", "distinct"), columns
    )


class CardinalityProfile:
    """Distinct counts per column and ``by`` group, exact below ``ceiling``.

    Columns that reach ``ceiling`` distinct values in the first rows of every ``probed`` group skip the
    full scan. This prunes ids, raw numbers and free text, which make up most of a table's size. The
    remaining columns are counted over all rows in one pass, unless they are covered by ``precomputed``:
    a tuple of variable names and a DataFrame of their distinct string values as ``by, variable, value``.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        by: str,
        ceiling: int,
        probed: Sequence[Hashable],
        precomputed: tuple[Sequence[str], DataFrame] | None = None,
    ):
        high_cardinality = _high_cardinality_in_all_groups(
            [rows.filter(col(by) == group) for group in probed], columns, ceiling
        )
        self._counts = {
            (group, name): ceiling for group in probed for name in high_cardinality
        }

        remaining_columns = [name for name in columns if name not in high_cardinality]
        # Nested values are counted by equality key rather than display string, so they cannot be used in a codebook.
        self._listed = {
            name: set()
            for name in remaining_columns
            if not is_nested(rows.schema[name])
        }
        value_limit = min(ceiling, MAX_LISTED_VALUES + 1)
        truncated_columns = set()
        for (group, name), values in _collect_capped_distinct_values(
            rows, remaining_columns, by, value_limit, precomputed
        ).items():
            self._counts[group, name] = len(values)
            if len(values) == value_limit < ceiling:
                truncated_columns.add(name)
                self._listed.pop(name, None)
            elif name in self._listed and len(values) < ceiling:
                self._listed[name] |= values
        if truncated_columns:
            counts = collect_metadata(
                distinct_counts(rows, sorted(truncated_columns), by)
            )
            self._counts |= {
                (group, name): distinct_count for group, name, distinct_count in counts
            }

    def within_range(
        self, groups: Sequence[Hashable], columns: Sequence[str], low: int, high: int
    ) -> tuple[str, ...]:
        """Return the columns whose maximum distinct count across ``groups`` is in ``[low, high)``.

        At least one of the groups must have been probed, and ``high`` must not exceed the ceiling.
        """
        max_counts = {
            name: max(self._counts.get((group, name), 0) for group in groups)
            for name in columns
        }
        return tuple(
            name
            for name, distinct_count in max_counts.items()
            if distinct_count in range(low, high)
        )

    def codebook(
        self, variables: Sequence[str], further_texts: Sequence[str] = ()
    ) -> Codebook | None:
        """Build a codebook from the groups where each variable is below the ceiling, or return None if values are unknown."""
        values_by_variable = {}
        for name in variables:
            # Invalid UTF-8 bytes reach Python as the replacement character, which changes the checksum.
            if name not in self._listed or any(
                "\N{REPLACEMENT CHARACTER}" in value for value in self._listed[name]
            ):
                return None
            # 0.0 and -0.0 count as one distinct value but have different string representations.
            negative_zero = ["-0.0"] if "0.0" in self._listed[name] else []
            values_by_variable[name] = self._listed[name].union(
                negative_zero, further_texts
            )
        return Codebook.of(values_by_variable)


def _high_cardinality_in_all_groups(
    group_dfs: Sequence[DataFrame], columns: Sequence[str], ceiling: int
) -> set[str]:
    """Probe the first group to rule out most columns, then probe the rest concurrently, as each job is small."""
    candidates = (
        _probe_high_cardinality(group_dfs[0], columns, ceiling)
        if group_dfs
        else columns
    )
    with ThreadPoolExecutor() as pool:
        return set(candidates).intersection(
            *pool.map(
                lambda df: _probe_high_cardinality(df, candidates, ceiling),
                group_dfs[1:],
            )
        )


def _probe_high_cardinality(
    rows: DataFrame, columns: Sequence[str], ceiling: int
) -> list[str]:
    """Return the columns with at least ``ceiling`` distinct hashes, and thus values, in the first ``PROBE_ROWS`` rows."""
    hashes = transform(
        _equality_keys(rows, columns),
        lambda value: when(value.isNotNull(), F.hash(value)),
    )
    sample = [row_hashes for (row_hashes,) in rows.select(hashes).take(PROBE_ROWS)]
    return [
        name
        for name, column_hashes in zip(columns, zip(*sample))
        if len(set(column_hashes) - {None}) >= ceiling
    ]


def _collect_capped_distinct_values(
    rows: DataFrame,
    columns: Sequence[str],
    by: str,
    ceiling: int,
    precomputed: tuple[Sequence[str], DataFrame] | None,
) -> dict[tuple, set[str]]:
    """All distinct values per group and column, or ``ceiling`` of them where there are more.

    Each task forwards only its own lowest ones, so a column with very many does not gather in one task.
    """
    precomputed_columns, precomputed_df = precomputed or ((), None)
    reused_columns = [
        name
        for name in columns
        if name in precomputed_columns and has_exact_text_form(rows.schema[name])
    ]
    scan_columns = [name for name in columns if name not in reused_columns]
    values_df, columns = (
        _unpivot_non_null_values(rows, scan_columns, by),
        scan_columns + reused_columns,
    )
    if reused_columns:
        slot = array_position(constant_array(columns, "string"), col("variable")) - 1
        values_df = values_df.union(
            precomputed_df.filter(col("variable").isin(reused_columns))
            .select(by, slot, "value")
            .dropna()
        )

    row_number = F.row_number().over(Window.partitionBy(by, "slot").orderBy("value"))
    capped_df = (
        values_df.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= ceiling)
    )
    distinct_values = defaultdict(set)
    for group, slot, value in collect_metadata(capped_df.drop("place")):
        distinct_values[group, columns[slot]].add(value)
    return distinct_values


def _unpivot_non_null_values(
    rows: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    return cells(rows, _equality_keys(rows, columns), by).filter(
        col("value").isNotNull()
    )


def _equality_keys(rows: DataFrame, columns: Sequence[str]) -> Column:
    return sql_array(
        [equality_key_sql(rows.schema[name]) for name in columns], "string"
    )
