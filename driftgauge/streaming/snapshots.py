"""Incremental updates to the drift history and crosstab as snapshot files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from driftgauge.functions.values import column, quoted, transition_type
from driftgauge.operators.crosstab import (
    CELL_COLUMNS,
    join_value_counts,
    count_values_by_id,
)
from driftgauge.operators.drift import (
    FREQUENCY_COLUMNS,
    compared_shares,
    format_drift_report,
    version_counts,
)
from driftgauge.operators.unpivot import replace_slot_with_variable, texts
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION, Comparison, distinct_snapshots
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata
from driftgauge.sources.outputs import DRIFT_TIMESTAMP_COLUMN, Outputs, ResultStore
from driftgauge.sources.tables import FolderTable
from driftgauge.streaming.jobs import StreamJob, run_stream_job
from driftgauge.streaming.state import BatchLog, KeyedState, RunningTotals

# Categorical features whose transitions are tracked by the streaming crosstab.
KEY_FEATURES = (
    "hh_income_band",
    "hh_life_stage",
    "ind_channel",
    "ind_email_opt_in",
    "ind_engagement",
    "ind_loyalty_tier",
)


class DriftHistoryStream(StreamJob):
    """Maintains the drift history for all pairs of consecutive weekly snapshots.

    Each batch is aggregated into category counts. Only comparisons whose snapshots received new rows
    are recomputed, using just those counts. The commit log is fixed when the job is created.
    Rows that arrive before their commit are still counted, and are published by a later job.
    """

    def __init__(
        self,
        table: FeatureTable,
        settings: Settings = DEFAULTS,
        folder: str | None = None,
        outputs: Outputs | None = None,
    ):
        super().__init__(table.spark, folder)
        self.comparisons = table.successive_pairs(table.weeks, settings.rules)
        self.settings = settings
        self.never_weekly = [
            commit.version for commit in set(table.commits) - set(table.weeks)
        ]
        self.counts = BatchLog(self.spark, f"{self.folder}/counts")
        self.store = ResultStore(self.spark, outputs or Outputs.under(self.folder))

    def relevant(self, df: DataFrame) -> DataFrame:
        monitored_columns = self.settings.rules.select(df.columns)
        return df.filter(~col(VERSION).isin(self.never_weekly)).selectExpr(
            VERSION, *map(quoted, monitored_columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = self.counts.write(
            batch_id, version_counts(batch, self.settings.rules.select(batch.columns))
        )
        updated_versions = {
            version
            for (version,) in collect_metadata(batch_counts.select(VERSION).distinct())
        }
        self._publish(
            [
                pair
                for pair in self.comparisons
                if updated_versions & {pair.latest.version, pair.previous.version}
            ]
        )

    def publish_overdue(self) -> None:
        """Reconcile the drift history with the commit log.

        Backfill comparisons whose rows arrived before their commit, and remove those for Monday
        loads that have since been superseded by a rerun.
        """
        if not self.counts.exists():
            return
        published = set()
        if self.store.history.exists():
            published.update(
                collect_metadata(
                    self.result()
                    .select("latest_version", "previous_version")
                    .distinct()
                )
            )
        for superseded_version in {latest for latest, _ in published}.intersection(
            self.never_weekly
        ):
            self.store.history.clear_partition(superseded_version)
        self._publish(
            [
                pair
                for pair in self.comparisons
                if (pair.latest.version, pair.previous.version) not in published
            ]
        )

    def result(self) -> DataFrame:
        return self.store.history.read().drop(DRIFT_TIMESTAMP_COLUMN)

    def _publish(self, comparisons: Sequence[Comparison]) -> None:
        version_filter = col(VERSION).isin(
            [snapshot.version for snapshot in distinct_snapshots(comparisons)]
        )
        shares = compared_shares(self.counts.read().filter(version_filter), comparisons)
        self.store.save_history(format_drift_report(shares, self.settings.threshold))


class CrosstabStream(StreamJob):
    """Maintains transition counts between two weekly snapshots whose rows may arrive in any order.

    The state holds counts per customer and value. Each batch retracts its customers' previous
    contributions and adds the updated ones, so a row whose match arrives later is no longer
    counted as unmatched. Each snapshot pair has its own subfolder.
    """

    def __init__(
        self,
        table: FeatureTable,
        settings: Settings = DEFAULTS,
        folder: str | None = None,
        variables: Sequence[str] = KEY_FEATURES,
    ):
        self.latest = table.week(settings.latest_rn)
        self.previous = table.week(settings.previous_rn)
        super().__init__(
            table.spark,
            folder and f"{folder}/{self.previous.version}-to-{self.latest.version}",
        )
        self.id_column = settings.id_column
        self.variables = variables
        self.tallies = KeyedState(
            self.spark, f"{self.folder}/tallies", ["id"], _sum_customer_counts
        )
        self.totals = RunningTotals(
            self.spark, f"{self.folder}/totals", _sum_cell_counts
        )
        self.crosstab = FolderTable(self.spark, f"{self.folder}/crosstab")

    def relevant(self, df: DataFrame) -> DataFrame:
        snapshots_df = df.filter(
            col(VERSION).isin(self.latest.version, self.previous.version)
        )
        return snapshots_df.selectExpr(
            VERSION, *map(quoted, [self.id_column, *self.variables])
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        df = batch.select(
            column(self.id_column).alias("id"),
            (col(VERSION) == self.latest.version).alias("on_latest"),
            texts(batch, self.variables).alias("values"),
        )
        # Rows with a null join key never match, so they never need to be retracted.
        null_id_counts = count_values_by_id(df.filter(col("id").isNull())).withColumn(
            "sign", lit(1)
        )
        signed_counts = self.tallies.before_and_after(
            batch_id, count_values_by_id(df.dropna(subset="id"))
        ).unionByName(null_id_counts)
        deltas = join_value_counts(signed_counts, by=["sign"]).withColumn(
            "count", col("sign") * col("count")
        )
        cells = self.totals.add(batch_id, deltas)
        self.crosstab.overwrite(
            replace_slot_with_variable(cells, self.variables).withColumn(
                "transition_type", transition_type()
            )
        )

    def result(self) -> DataFrame:
        return self.crosstab.read()


def stream_drift_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Build the drift history as snapshot files arrive, without waiting for the weekly run."""
    job = DriftHistoryStream(
        open_feature_table(spark, source), settings, folder, outputs
    )
    job.publish_overdue()
    return run_stream_job(job, source, "feature_snapshots")


def stream_crosstab(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Count transitions of the key features between two weekly snapshots whose rows may arrive in any order."""
    return run_stream_job(
        CrosstabStream(open_feature_table(spark, source), settings, folder),
        source,
        "feature_snapshots",
    )


def _sum_customer_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("id", "lone_side", "slot", "value").agg(
        *[F.sum(name).alias(name) for name in FREQUENCY_COLUMNS]
    )


def _sum_cell_counts(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy(*CELL_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") != 0)
    )
