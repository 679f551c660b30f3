"""Drift and value transitions between weekly snapshots, computed from the change feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, spark_partition_id, struct

from driftgauge.functions.clock import utc_date
from driftgauge.functions.values import as_category, transition_type
from driftgauge.operators.drift import FREQUENCY_COLUMNS, flag_shares, with_totals
from driftgauge.operators.feed import (
    initial_changes,
    resolve_deletes,
    merge_changes,
    net_changes,
    sets_any_variable,
)
from driftgauge.operators.tracing import single_rows
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, texts
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize
from driftgauge.sources.tables import FolderTable
from driftgauge.streaming.jobs import StreamJob, run_stream_job
from driftgauge.streaming.state import KeyedState, RunningTotals, deduplicate_stream

# Features that the change feed updates often enough to monitor between snapshots.
LIVE_FEATURES = (
    "ind_loyalty_tier",
    "ind_channel",
    "ind_engagement",
    "ind_payment_method",
)

SNAPSHOT_BATCH = -1
"""Batch ID used to initialize the state from the baseline snapshot."""


class LiveDrift(StreamJob):
    """Applies the change feed to the latest weekly snapshot and publishes category shares after each batch.

    The baseline includes only customers with exactly one row. Each batch recounts only the customers it changes.
    Each snapshot has its own subfolder, so a job created after the next Monday load starts from the new snapshot.
    """

    def __init__(
        self,
        table: FeatureTable,
        settings: Settings = DEFAULTS,
        folder: str | None = None,
        variables: Sequence[str] = LIVE_FEATURES,
    ):
        self.snapshot = table.week(settings.latest_rn)
        super().__init__(
            table.spark, folder and f"{folder}/since-{self.snapshot.version}"
        )
        self.table = table
        self.settings = settings
        self.variables = variables
        merge = partial(merge_changes, slots=len(variables))
        self.changes = KeyedState(
            self.spark,
            f"{self.folder}/changes",
            ["id"],
            merge,
            first_batch=SNAPSHOT_BATCH,
        )
        self.totals = RunningTotals(
            self.spark, f"{self.folder}/totals", _sum_categories
        )
        self.shares = FolderTable(self.spark, f"{self.folder}/shares")

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(col("event_ts") > lit(self.snapshot.committed_at))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        baseline = self._log_snapshot() if batch_id == 0 else None
        signed_state = self.changes.before_and_after(
            batch_id, net_changes(batch, self.variables)
        )
        weights = {"freq_latest": col("sign"), "freq_previous": lit(0)}
        customers = (
            resolve_deletes(signed_state).filter("has_sets").withColumns(weights)
        )
        if baseline is not None:
            customers = customers.unionByName(baseline, allowMissingColumns=True)
        unpivoted = cells(customers, "sets.value", *FREQUENCY_COLUMNS).withColumn(
            "category", as_category("value")
        )
        self._publish(
            self.totals.add(
                batch_id, replace_slot_with_variable(unpivoted, self.variables)
            )
        )

    def result(self) -> DataFrame:
        return self.shares.read()

    def _log_snapshot(self) -> DataFrame:
        """Initialize the state from the snapshot and return its customers with baseline and current counts of 1."""
        snapshot_df = self.table.rows([self.snapshot])
        customers = single_rows(
            snapshot_df,
            self.settings.id_column,
            texts(snapshot_df, self.variables),
            VERSION,
        )
        _, initial_state = self.changes.add(
            SNAPSHOT_BATCH, materialize(initial_changes(customers))
        )
        return initial_state.withColumns(dict.fromkeys(FREQUENCY_COLUMNS, lit(1)))

    def _publish(self, counts: DataFrame) -> None:
        shares = flag_shares(
            with_totals(counts), ["variable", "category"], self.settings.threshold
        )
        metric_columns = [
            col(f"{metric}_{side}").alias(f"{metric}_{suffix}")
            for metric in ("freq", "pct")
            for side, suffix in (("previous", "start"), ("latest", "now"))
        ]
        self.shares.overwrite(
            shares.select(
                "variable", "category", *metric_columns, "pct_diff", "flagged"
            )
        )


class ValueTransitions(StreamJob):
    """Maintains daily counts of transitions between each customer's consecutive feature values.

    A late update is inserted in event-time order: the transition it splits is retracted, and the
    two resulting transitions are added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        variables: Sequence[str] = LIVE_FEATURES,
    ):
        super().__init__(spark, folder)
        self.variables = variables
        self.updates = KeyedState(
            spark, f"{self.folder}/updates", ["customer_id", "feature_name"]
        )
        self.totals = RunningTotals(spark, f"{self.folder}/totals", _sum_transitions)
        self.transitions = FolderTable(spark, f"{self.folder}/transitions")

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter(sets_any_variable(self.variables)).dropna(
            subset=["customer_id", "event_ts"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(
                "update_id", "customer_id", "feature_name", "event_ts", "new_value"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update_pairs = _successive_updates(
            self.updates.before_and_after(batch_id, batch), [*self.updates.keys, "sign"]
        )
        deltas = update_pairs.withColumns(
            {
                "event_day": utc_date("later.event_ts"),
                "previous_value": col("earlier.new_value"),
                "latest_value": col("later.new_value"),
                "transitions": col("sign"),
            }
        )
        self.transitions.overwrite(
            self.totals.add(batch_id, deltas).withColumn(
                "transition_type", transition_type()
            )
        )

    def result(self) -> DataFrame:
        return self.transitions.read()


def stream_live_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Detect drift before the next weekly load by incrementally applying the change feed to the latest snapshot."""
    return run_stream_job(
        LiveDrift(open_feature_table(spark, source), settings, folder),
        source,
        "feature_updates",
    )


def stream_value_transitions(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Count daily category transitions from the change feed, including those not captured by snapshots."""
    return run_stream_job(ValueTransitions(spark, folder), source, "feature_updates")


def _sum_categories(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("variable", "category").agg(
        *[F.sum(name).alias(name) for name in FREQUENCY_COLUMNS]
    )
    return totals.filter(greatest(*FREQUENCY_COLUMNS) > 0)


def _sum_transitions(moves: DataFrame) -> DataFrame:
    grouped = moves.groupBy(
        "event_day", "feature_name", "previous_value", "latest_value"
    )
    return grouped.agg(F.sum("transitions").alias("transitions")).filter(
        col("transitions") != 0
    )


def _successive_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``*keys, earlier, later`` for each pair of consecutive updates with the same key.

    The feed can be heavily skewed toward one account, even within one second, so this avoids a single sort per key.
    Updates are paired within range partitions, then across partitions using each one's first and last update.
    """
    keyed_updates = updates.select(
        *keys, struct("event_ts", "update_id", "new_value").alias("later")
    )
    # Range boundaries are sampled, so checkpoint to keep partition assignments stable across uses.
    partitioned = materialize(
        keyed_updates.repartitionByRange(*keys, "later").withColumn(
            "block", spark_partition_id()
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("later")
    local_pairs = partitioned.select(
        *keys, lag("later").over(block_window).alias("earlier"), "later"
    )
    bounds = partitioned.groupBy(*keys, "block").agg(
        F.min("later").alias("later"), F.max("later").alias("last")
    )
    boundary_pairs = bounds.select(
        *keys, lag("last").over(Window.partitionBy(keys).orderBy("later")), "later"
    )
    return local_pairs.union(boundary_pairs).filter(col("earlier").isNotNull())
