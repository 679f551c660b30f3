"""Exact cumulative counts and quantiles, without sorting any group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lead,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from driftgauge.sources.scratch import materialize


def quantile_rank(total: Column, numerator: int, denominator: int) -> Column:
    """Return the rank of the smallest value with at least ``numerator / denominator`` of all values at or below it."""
    return call_function("div", total * numerator + (denominator - 1), lit(denominator))


class Distribution:
    """Counts per distinct ``value`` and group, partitioned for cumulative count and rank queries.

    The values are range-partitioned into blocks. A running total is then the total of the group's
    earlier blocks plus a running total within one block, so a group may be of any size.

    ``counts`` has one row per ``by`` group and ``value``, and the count columns named in ``weights``.
    """

    def __init__(
        self, counts: DataFrame, by: Sequence[str], weights: Sequence[str] = ("rows",)
    ):
        self.by = list(by)
        self.weights = list(weights)
        # Range bounds are sampled, so checkpoint the blocks to keep them identical on every use.
        block = struct(spark_partition_id().alias("range"), *by)
        self.counts = materialize(
            counts.repartitionByRange(*by, "value").withColumn("block", block)
        )

    @classmethod
    def of(cls, values_df: DataFrame, by: Sequence[str]) -> "Distribution":
        """Build the distribution of ``value`` from unaggregated rows, ignoring nulls."""
        counts_df = (
            values_df.filter(col("value").isNotNull())
            .groupBy(*by, "value")
            .agg(count("*").alias("rows"))
        )
        return cls(counts_df, by)

    def cumulative(self) -> DataFrame:
        """Return the counts with ``next_value`` and, per weight, ``<weight>_upto`` (inclusive) and ``<weight>_total``."""
        return self._within(self._blocks())

    def values_at(self, ranks_fn: Callable[[Column], Sequence[Column]]) -> DataFrame:
        """Return ``*by, picked``: an array of the values at the 1-based ranks that ``ranks_fn`` derives from the total.

        Only blocks that contain a requested rank are sorted.
        """
        (weight,) = self.weights
        block_offset = col(f"{weight}_before")
        cumulative_count = col(f"{weight}_upto")
        blocks_df = (
            self._blocks()
            .withColumn("ranks", array(*ranks_fn(col(f"{weight}_total"))))
            .filter(
                exists(
                    "ranks",
                    lambda rank: (rank > block_offset)
                    & (rank <= block_offset + col(f"{weight}_in_block")),
                )
            )
        )
        return (
            self._within(blocks_df)
            .select("*", posexplode("ranks").alias("place", "rank"))
            .filter(
                (col("rank") > cumulative_count - col(weight))
                & (col("rank") <= cumulative_count)
            )
            .groupBy(self.by)
            .agg(
                sort_array(collect_list(struct("place", "value"))).value.alias("picked")
            )
        )

    def _blocks(self) -> DataFrame:
        block_totals_df = self.counts.groupBy(*self.by, "block").agg(
            F.min("value").alias("block_start"),
            *[F.sum(name).alias(f"{name}_in_block") for name in self.weights],
        )
        ordered_window = Window.partitionBy(self.by).orderBy("block_start")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        derived_columns = {"next_block_start": lead("block_start").over(ordered_window)}
        for name in self.weights:
            derived_columns[f"{name}_before"] = coalesce(
                F.sum(f"{name}_in_block").over(preceding_window), lit(0)
            )
            derived_columns[f"{name}_total"] = F.sum(f"{name}_in_block").over(
                Window.partitionBy(self.by)
            )
        return block_totals_df.withColumns(derived_columns)

    def _within(self, blocks_df: DataFrame) -> DataFrame:
        ordered_window = Window.partitionBy("block").orderBy("value")
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        derived_columns = {
            f"{name}_upto": col(f"{name}_before") + F.sum(name).over(running_window)
            for name in self.weights
        }
        derived_columns["next_value"] = coalesce(
            lead("value").over(ordered_window), "next_block_start"
        )
        return self.counts.join(blocks_df.drop(*self.by), "block").withColumns(
            derived_columns
        )
