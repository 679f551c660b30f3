"""Column expressions for percentages and threshold-based drift flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# Decimal places and flag labels used in the published tables.
DRIFT_DECIMAL_PLACES = 4
CROSSTAB_DECIMAL_PLACES = 2
FLAGGED = "Significant Change"
NOT_FLAGGED = "No Significant Change"


def percentage(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def rounded_percentage(
    numerator: str | Column,
    denominator: str | Column,
    decimals: int = DRIFT_DECIMAL_PLACES,
) -> Column:
    """Return the percentage rounded half-up, as in the published tables."""
    return F.round(percentage(numerator, denominator), decimals)


def percentage_point_change(latest: Column, previous: Column) -> Column:
    """Return the difference between two rounded percentages, rounded again to remove floating-point error."""
    return F.round(latest - previous, DRIFT_DECIMAL_PLACES)


def exceeds_threshold(change: str | Column, threshold: float | Column) -> Column:
    """Return whether the absolute change is strictly greater than the threshold, or false if either is null."""
    return coalesce(F.abs(change) > threshold, lit(False))


def drift_flag(change: str | Column, threshold: float | Column) -> Column:
    """Map the result of ``exceeds_threshold`` to the label used in the published drift tables."""
    return when(exceeds_threshold(change, threshold), FLAGGED).otherwise(NOT_FLAGGED)


def sum_if(condition: Column, value_column: str) -> Column:
    """Sum a column over the rows in a group that match the condition, returning 0 if none match."""
    return F.sum(when(condition, col(value_column)).otherwise(0))


def widen_count(count: str | Column) -> Column:
    """Cast a count to decimal to avoid overflow when multiplying counts."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
