"""The weekly run: compare two Monday snapshots and publish the results."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from driftgauge.functions.shares import FLAGGED, sum_if
from driftgauge.operators.crosstab import (
    format_crosstab,
    transition_counts,
    with_percentages,
)
from driftgauge.operators.drift import compared_shares, format_drift_report, pair_shares
from driftgauge.operators.sides import with_comparison_labels
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import get_version_counts, get_compared_shares
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.outputs import (
    CROSSTAB_TIMESTAMP_COLUMN,
    DRIFT_TIMESTAMP_COLUMN,
    Outputs,
    ResultStore,
)
from driftgauge.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The snapshots and columns compared by a completed weekly run."""

    latest_version: int
    previous_version: int
    latest_week: date
    previous_week: date
    drift_columns: tuple[str, ...]
    skipped_columns: tuple[str, ...]
    categorical_columns: tuple[str, ...]
    run_timestamp: datetime

    def __str__(self) -> str:
        return (
            f"Compared version {self.latest_version} ({self.latest_week}) with version "
            f"{self.previous_version} ({self.previous_week}): {len(self.drift_columns)} drift columns, "
            f"{len(self.categorical_columns)} categorical columns, "
            f"skipped: {', '.join(self.skipped_columns) or 'none'}."
        )


class WeeklyRun:
    """Writes the drift summary, drift history and crosstab for one snapshot pair, with a shared run timestamp.

    Each write is idempotent, so a run interrupted at any point can be recovered by rerunning it.
    """

    def __init__(
        self, table: FeatureTable, store: ResultStore, settings: Settings = DEFAULTS
    ):
        self.table = table
        self.store = store
        self.settings = settings
        self.scope = Scope(table, settings)
        self.stamp = datetime.now(UTC)

    def drift(self, counts: DataFrame | None = None) -> DataFrame:
        """Compute the drift summary, reusing the precomputed per-version ``counts`` if provided."""
        self.scope.report_skipped("The drift monitor")
        pair = self.scope.for_drift()
        if counts is not None:
            shares = compared_shares(counts, [pair])
        elif self.table.inputs.value_counts:
            shares = get_compared_shares(self.table, [pair])
        else:
            shares = with_comparison_labels(
                pair_shares(self.table.sides(pair), pair.variables), pair
            )
        return format_drift_report(shares, self.settings.threshold)

    def crosstab(self) -> DataFrame:
        """Compute the transition crosstab."""
        pair = self.scope.for_crosstab()
        codebook = self.scope.census.codebook(pair.variables)
        counts = transition_counts(
            self.table.sides(pair), self.settings.id_column, pair.variables, codebook
        )
        return format_crosstab(with_comparison_labels(with_percentages(counts), pair))

    def publish_summary(self) -> None:
        self.store.save_summary(self.drift(), self.stamp)

    def publish_history(self) -> None:
        self.store.add_summary_to_history()

    def publish_crosstab(self) -> None:
        self.store.save_crosstab(self.crosstab(), self.stamp)

    def publish_all(self) -> RunReport:
        """Validate that both monitors can run, then write their tables."""
        drift_pair = self.scope.for_drift()
        counts = materialize(
            get_version_counts(self.table, drift_pair.snapshots, drift_pair.variables)
        )
        self.scope.take_census_with(counts)
        crosstab_pair = self.scope.for_crosstab()
        self.store.save_summary(self.drift(counts), self.stamp)
        self.publish_history()
        self.publish_crosstab()
        report = RunReport(
            latest_version=drift_pair.latest.version,
            previous_version=drift_pair.previous.version,
            latest_week=drift_pair.latest.day,
            previous_week=drift_pair.previous.day,
            drift_columns=drift_pair.variables,
            skipped_columns=self.scope.skipped,
            categorical_columns=crosstab_pair.variables,
            run_timestamp=self.stamp,
        )
        log.info("%s", report)
        return report


def run_weekly(
    spark: SparkSession, source: Source, outputs: Outputs, settings: Settings = DEFAULTS
) -> RunReport:
    """Publish the drift summary, drift history and crosstab. This is the job to schedule on Mondays.

    Raises a ``MonitorError``, before writing anything, if either monitor cannot run.
    """
    return _create_weekly_run(spark, source, settings, outputs).publish_all()


def weekly_monitoring_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Run the weekly job and return a per-variable summary of the three output tables.

    For the drift tables, ``counted`` is the latest snapshot's row count and ``changed`` is the number of
    flagged categories. For the crosstab, they count all row pairs and those that moved between values.
    """
    run = _create_weekly_run(spark, source, settings, outputs)
    run.publish_all()
    tables = {
        "drift_summary": run.store.summary,
        "drift_history": run.store.history,
        "crosstab": run.store.crosstab,
    }
    return reduce(
        DataFrame.union,
        [
            summarize_stored_results(name, table.read())
            for name, table in tables.items()
        ],
    )


def summarize_stored_results(table_name: str, results: DataFrame) -> DataFrame:
    """Summarize a drift table or crosstab by variable and version pair."""
    if "drift_flag" in results.columns:
        total_count = F.sum("freq_latest")
        changed_count = count_if(col("drift_flag") == FLAGGED)
    else:
        total_count = F.sum("count")
        changed_count = sum_if(col("transition_type") == "moved", "count")
    by_variable = results.groupBy(
        lit(table_name).alias("output_table"),
        "variable",
        "latest_version",
        "previous_version",
    )
    return by_variable.agg(
        count("*").alias("stored_rows"),
        total_count.alias("counted"),
        changed_count.alias("changed"),
    )


def drift_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish each monitored category's count and share in both weeks, flagging changes that exceed the threshold.

    Nulls are counted as the category ``(null)``. Returns the stored rows without the timestamp column.
    """
    run = _create_weekly_run(spark, source, settings, outputs)
    run.publish_summary()
    return run.store.summary.read().drop(DRIFT_TIMESTAMP_COLUMN)


def transition_crosstab(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Publish how customers moved between the values of each categorical column since last week.

    A value is null if the customer is absent or has none. Returns the stored rows without their stamp.
    """
    run = _create_weekly_run(spark, source, settings, outputs)
    run.publish_crosstab()
    return run.store.crosstab.read().drop(CROSSTAB_TIMESTAMP_COLUMN)


def _create_weekly_run(
    spark: SparkSession, source: Source, settings: Settings, outputs: Outputs | None
) -> WeeklyRun:
    return WeeklyRun(
        open_feature_table(spark, source), ResultStore(spark, outputs), settings
    )
