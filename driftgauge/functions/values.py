"""Expressions for referencing, formatting, comparing and classifying feature values of any type."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NULL_CATEGORY = "(null)"

# Placeholder strings for missing values, matched after trimming and lowercasing.
PLACEHOLDER_TEXTS = ("", NULL_CATEGORY, "n/a")

# Possible transitions of a value between two snapshots.
TRANSITION_TYPES = (
    "stayed",
    "moved",
    "new_in_latest",
    "missing_in_latest",
    "both_null",
)

_FLOATING_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote a SQL identifier, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, treating dots and backticks literally."""
    return col(quoted(name))


def sql_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, correctly typed even when empty.

    Per-feature expressions are written as SQL and parsed here in a single call. Building them from
    ``Column`` objects takes dozens of JVM calls per feature, which adds up to seconds for a wide table.
    """
    return expr(f"cast(array({', '.join(expressions)}) AS array<{element_type}>)")


def constant_array(items: Iterable, element_type: str) -> Column:
    """Build an array literal from strings, numbers or dates."""
    return lit(np.array([str(item) for item in items], dtype=str)).cast(
        f"array<{element_type}>"
    )


def item_at(items: Iterable, index: str | Column, element_type: str) -> Column:
    """Return the element of a short constant list at a zero-based index, or null if out of bounds."""
    return get(constant_array(items, element_type), index)


def text_sql(field: StructField) -> str:
    """Return SQL that casts the field to string, preserving nulls. Timestamps use UTC regardless of session time zone."""
    value = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        value = f"timestampadd(MICROSECOND, unix_micros({value}), timestamp_ntz'1970-01-01')"
    return f"cast({value} AS string)"


def as_text(field: StructField) -> Column:
    """Return the ``text_sql`` expression as a ``Column``."""
    return expr(text_sql(field))


def as_category(text: str | Column) -> Column:
    """Return the drift category of a string value, mapping null to ``NULL_CATEGORY``."""
    return coalesce(text, lit(NULL_CATEGORY))


def is_nested(field: StructField) -> bool:
    """Return whether the field is an array, map or struct."""
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def equality_key_sql(field: StructField) -> str:
    """Return SQL for a string key that matches if and only if the values are equal.

    A plain string cast is not enough: it distinguishes 0.0 from -0.0, but not ['a, b'] from ['a', 'b'].
    """
    value = quoted(field.name)
    if is_nested(field):
        return f"to_json({value})"
    if isinstance(field.dataType, _FLOATING_TYPES):
        return f"cast({value} + 0F AS string)"
    return text_sql(field)


def has_exact_text_form(field: StructField) -> bool:
    """Return whether the field's display string is also its equality key."""
    return equality_key_sql(field) == text_sql(field)


def finite_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def placeholder_sql(field: StructField) -> str:
    """Return a SQL predicate that detects missing-value placeholders: NaN, empty arrays and ``PLACEHOLDER_TEXTS``.

    The predicate evaluates to null for null input.
    """
    value = quoted(field.name)
    predicate = "false"
    if isinstance(field.dataType, _FLOATING_TYPES):
        predicate = f"isnan({value})"
    elif isinstance(field.dataType, ArrayType):
        predicate = f"size({value}) = 0"
    elif isinstance(field.dataType, StringType):
        predicate = f"lower(trim({value})) IN {PLACEHOLDER_TEXTS}"
    return f"if({value} IS NULL, NULL, {predicate})"


def is_distinct_from(left: str, right: str) -> Column:
    """Return whether two columns differ, using null-safe equality."""
    return ~col(left).eqNullSafe(col(right))


def transition_type(
    previous: str = "previous_value", latest: str = "latest_value"
) -> Column:
    """Classify a pair of previous and latest values as one of ``TRANSITION_TYPES``."""
    before, after = col(previous), col(latest)
    from_null = when(after.isNull(), "both_null").otherwise("new_in_latest")
    from_non_null = when(before == after, "stayed").when(before != after, "moved")
    return when(before.isNull(), from_null).otherwise(
        from_non_null.otherwise("missing_in_latest")
    )
