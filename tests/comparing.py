"""Independent reference implementations and assertion helpers for verifying job results."""

import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from driftgauge.definitions import load_sql_definition, with_shared_ctes
from driftgauge.sources.inputs import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with the folder's input tables, loaded into memory because Parquet statistics omit NaN."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in ("feature_snapshots", *SCHEMAS):
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.sql(f"CREATE TABLE {table} AS FROM '{path}'")
    return connection


def run_query(folder: str, query: str) -> list[tuple]:
    """Run a query on the folder's tables and return its rows. The query may use the SQL definitions' shared CTEs."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition on the folder's tables and return the result."""
    with connect(folder) as connection:
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} should be {_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"


def roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float | None:
    """Compute ROC AUC from the rank sum of the positives. Return None if either class is missing."""
    positive_ranks = pd.Series(scores).rank()[list(labels)]
    num_pairs = len(positive_ranks) * (len(scores) - len(positive_ranks))
    return (
        (positive_ranks.sum() - math.comb(len(positive_ranks) + 1, 2)) / num_pairs
        if num_pairs
        else None
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("<")[0].partition("[")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = [
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
        for values in table.columns
    ]
    rows = zip(*[values.to_pylist() for values in columns])
    return sorted(
        rows,
        key=lambda row: (repr([row[index] for index in non_float_indices]), repr(row)),
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-8)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
