"""Compute the net changes per customer from the upstream change data capture (CDC) feed.

Updates apply in ``(event_ts, update_id)`` order, but only a customer's latest delete and latest
value for each variable matter. Both are max aggregations, so they need no sort, are unaffected by
duplicate or out-of-order delivery, and can be computed incrementally and merged.

A *changes* DataFrame has the columns ``id``, ``deleted_at`` (an event ordering key, or null) and
``sets`` (an array holding a struct of ``at`` and ``value``, or null, for each variable slot).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    lit,
    struct,
    transform,
    when,
)

from driftgauge.functions.clock import MICROS_PER_HOUR, elapsed_micros

LATENESS_THRESHOLD_MICROS = 24 * MICROS_PER_HOUR

_EVENT_ORDER_TYPE = "struct<event_ts: timestamp, update_id: bigint>"
_SET_UPDATES_TYPE = f"array<struct<at: {_EVENT_ORDER_TYPE}, value: string>>"


def is_late() -> Column:
    """Return whether an update's arrival delay exceeds the lateness threshold; false if a timestamp is null."""
    return coalesce(
        elapsed_micros("event_ts", "received_ts") > LATENESS_THRESHOLD_MICROS,
        lit(False),
    )


def sets_any_variable(variables: Sequence[str]) -> Column:
    """Return whether an update sets any of the given variables."""
    return (col("change_kind") == "set") & col("feature_name").isin(list(variables))


def net_changes(
    updates: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deletes and updates to the given variables into net changes per customer and ``by`` group."""
    is_delete = col("change_kind") == "delete"
    event_order = struct("event_ts", "update_id")
    set_updates = [
        when(sets_any_variable([name]), struct(event_order, "new_value"))
        for name in variables
    ]
    update_changes = updates.filter(
        col("customer_id").isNotNull() & (is_delete | sets_any_variable(variables))
    ).select(
        *by,
        col("customer_id").alias("id"),
        when(is_delete, event_order).alias("deleted_at"),
        array(set_updates).cast(_SET_UPDATES_TYPE).alias("sets"),
    )
    return merge_changes(update_changes, len(variables), by)


def initial_changes(rows: DataFrame) -> DataFrame:
    """Convert ``id, values`` rows into baseline changes that sort before every update."""
    min_event_order = struct(lit(None), lit(None)).cast(_EVENT_ORDER_TYPE)
    return rows.select(
        "id",
        lit(None).cast(_EVENT_ORDER_TYPE).alias("deleted_at"),
        transform(
            "values",
            lambda value: struct(min_event_order.alias("at"), value.alias("value")),
        ).alias("sets"),
    )


def merge_changes(changes: DataFrame, slots: int, by: Sequence[str] = ()) -> DataFrame:
    """Merge changes per customer and ``by`` group, keeping the latest delete and the latest value per slot."""
    return changes.groupBy("id", *by).agg(
        F.max("deleted_at").alias("deleted_at"),
        array([F.max(col("sets")[slot]) for slot in range(slots)])
        .cast(_SET_UPDATES_TYPE)
        .alias("sets"),
    )


def resolve_deletes(changes: DataFrame) -> DataFrame:
    """Null out ``sets`` entries superseded by a delete, and add the ``deleted`` and ``has_sets`` flags."""
    has_delete = col("deleted_at").isNotNull()
    active_sets = transform(
        "sets", lambda entry: when(~has_delete | (entry.at > col("deleted_at")), entry)
    )
    return changes.withColumns({"sets": active_sets, "deleted": has_delete}).withColumn(
        "has_sets", exists("sets", lambda entry: entry.isNotNull())
    )
