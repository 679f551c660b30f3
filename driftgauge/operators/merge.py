"""Merge change feed updates into a snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from driftgauge.functions.values import column, quoted
from driftgauge.operators.feed import resolve_deletes, net_changes
from driftgauge.operators.joins import lookup_join, measure_frame


def apply_updates(
    snapshot_df: DataFrame,
    updates_df: DataFrame,
    id_column: str,
    variables: Sequence[str],
) -> DataFrame:
    """Return the snapshot with the updates applied in order.

    A delete removes all of a customer's rows. A set is an upsert: it updates all of them, or inserts
    an otherwise null row if there is none. Other rows are unchanged, including null ids and duplicates.
    """
    changes = measure_frame(
        resolve_deletes(net_changes(updates_df, variables)).select(
            col("id").alias(id_column),
            struct("sets", "deleted", "has_sets").alias("feed_effect"),
        )
    )
    change = col("feed_effect")
    retained_df = lookup_join(snapshot_df, changes, [id_column], "left").filter(
        change.isNull() | ~change.deleted
    )

    upserts_df = changes.frame.filter(change.has_sets)
    reinserted_df = upserts_df.filter(change.deleted)
    inserted_df = upserts_df.filter(~change.deleted).join(
        snapshot_df.select(id_column).distinct(), id_column, "left_anti"
    )

    def get_updated_value(slot: int, name: str) -> Column:
        assignment = change.sets[slot]
        cast_value = assignment.value.try_cast(snapshot_df.schema[name].dataType)
        return when(assignment.isNull(), column(name)).otherwise(cast_value)

    merged_df = retained_df.unionByName(
        reinserted_df.unionByName(inserted_df), allowMissingColumns=True
    )
    updated_df = merged_df.withColumns(
        {name: get_updated_value(slot, name) for slot, name in enumerate(variables)}
    )
    return updated_df.selectExpr(*map(quoted, snapshot_df.columns))
