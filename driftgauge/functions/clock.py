"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    unix_micros,
    weekday,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str | Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_week(timestamp: str | Column) -> Column:
    """Return the start date (Monday) of the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
