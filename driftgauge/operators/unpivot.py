"""Unpivot wide rows to long format, with one row per value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode_outer

from driftgauge.functions.values import (
    NULL_CATEGORY,
    column,
    finite_sql,
    item_at,
    sql_array,
    text_sql,
)


def texts(rows: DataFrame, variables: Sequence[str]) -> Column:
    """Return a row's values as an array of strings in slot order."""
    return sql_array([text_sql(rows.schema[name]) for name in variables], "string")


def category_array(rows: DataFrame, variables: Sequence[str]) -> Column:
    """Return the same array as ``texts``, with nulls replaced by ``NULL_CATEGORY``."""
    return sql_array(
        [
            f"coalesce({text_sql(rows.schema[name])}, '{NULL_CATEGORY}')"
            for name in variables
        ],
        "string",
    )


def numbers(variables: Sequence[str]) -> Column:
    """Return a row's values as an array of doubles in slot order, with null for non-finite values."""
    return sql_array(map(finite_sql, variables), "double")


def cells(rows: DataFrame, values: str | Column, *keep: str | Column) -> DataFrame:
    """Explode the ``values`` array to one row per element: the ``keep`` columns, ``slot`` and ``value``."""
    # Use an outer explode: for an inner one, the optimiser may build the array a second time just to check its size.
    return rows.select(*keep, posexplode_outer(values).alias("slot", "value")).filter(
        "slot IS NOT NULL"
    )


def variable_at(variables: Sequence[str], slot: str | Column = "slot") -> Column:
    """Return the name of the variable at ``slot``."""
    return item_at(variables, slot, "string")


def replace_slot_with_variable(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Replace the ``slot`` column with ``variable``, preserving column order."""
    return df.withColumn("slot", variable_at(variables)).withColumnRenamed(
        "slot", "variable"
    )


def unpivot_to_long(
    rows: DataFrame, id_column: str, variables: Sequence[str], value_name: str
) -> DataFrame:
    """Return one (id, variable, string value) row per row and variable. Keeps nulls and duplicates; no shuffle."""
    long_df = replace_slot_with_variable(
        cells(rows, texts(rows, variables), column(id_column).alias("id")), variables
    )
    return long_df.toDF(id_column, "variable", value_name)
