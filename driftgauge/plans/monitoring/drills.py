"""Drills that simulate reruns, restarts, failed writes and schema changes on real data in a scratch directory.

Run them to validate a new storage system before publishing tables to it. Unless noted otherwise,
each returns the final drift history without the timestamp column.
"""

import logging
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from driftgauge.operators.drift import format_drift_report
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.monitoring.weekly import WeeklyRun, summarize_stored_results
from driftgauge.plans.views import get_compared_shares
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.outputs import DRIFT_TIMESTAMP_COLUMN, Outputs, ResultStore
from driftgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

_INJECTED_FAILURE_MESSAGE = "This write was made to fail for a rehearsal."


def drift_history_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Simulate reruns: each upsert replaces only the history rows for its own variables and version.

    Saves last week, this week, this week again, and finally this week's household columns against
    an older snapshot.
    """
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)
    household_settings = replace(
        settings,
        previous_rn=settings.previous_rn + 1,
        rules=replace(settings.rules, prefixes=(settings.household_prefix,)),
    )
    pairs = [
        Scope(table, config).for_drift()
        for config in (_shift_back_one_week(settings), settings, household_settings)
    ]
    shares = materialize(get_compared_shares(table, pairs))
    for comparison_index in (0, 1, 1, 2):
        store.save_drift(
            format_drift_report(
                shares.filter(col("comparison") == comparison_index), settings.threshold
            )
        )
    return store.history.read().drop(DRIFT_TIMESTAMP_COLUMN)


def weekly_run_restart(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Simulate a restart: interrupt this week's run after its first write, then rerun it from the start."""
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)
    previous_report = WeeklyRun(
        table, store, _shift_back_one_week(settings)
    ).publish_all()
    WeeklyRun(table, store, settings).publish_summary()

    # The restarted run has no in-memory state, only the table locations.
    reopened_store = ResultStore(spark, store.outputs)
    if (
        reopened_store.history.read()
        .filter(col("latest_version") == previous_report.latest_version)
        .isEmpty()
    ):
        raise RuntimeError(
            f"The stop lost the finished week of {previous_report.latest_week} from the history."
        )
    WeeklyRun(open_feature_table(spark, source), reopened_store, settings).publish_all()
    return store.history.read().drop(DRIFT_TIMESTAMP_COLUMN)


def drift_history_schema_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Simulate schema evolution: this week's result adds ``drift_threshold`` and drops ``freq_diff``.

    The summary takes the new schema. The history keeps both columns, with nulls where a write lacked one.
    """
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)
    store.save_drift(WeeklyRun(table, store, _shift_back_one_week(settings)).drift())
    latest_drift = WeeklyRun(table, store, settings).drift()
    store.save_drift(
        latest_drift.drop("freq_diff").withColumn(
            "drift_threshold", lit(float(settings.threshold))
        )
    )
    return store.history.read().drop(DRIFT_TIMESTAMP_COLUMN)


def failed_overwrite_recovery(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Simulate a failed overwrite: last week's summary and crosstab stay intact, and a retry replaces them.

    Returns a per-variable summary of each table as seen by a new reader at the ``failed`` and ``retried`` stages.
    ``counted`` is the latest snapshot's row count (for the crosstab, the total number of row pairs).
    """
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)

    def summarize_stage(stage: str) -> DataFrame:
        reader = ResultStore(spark, store.outputs)
        summaries = summarize_stored_results(
            "drift_summary", reader.summary.read()
        ).union(summarize_stored_results("crosstab", reader.crosstab.read()))
        return materialize(
            summaries.select(lit(stage).alias("stage"), "*").drop("changed")
        )

    previous_run, latest_run = (
        WeeklyRun(table, store, config)
        for config in (_shift_back_one_week(settings), settings)
    )
    previous_run.publish_summary()
    previous_run.publish_crosstab()
    writes = [
        ("drift summary", store.save_summary, materialize(latest_run.drift())),
        ("crosstab", store.save_crosstab, materialize(latest_run.crosstab())),
    ]
    for name, save, df in writes:
        try:
            save(_inject_task_failure(df), latest_run.stamp)
        except (PySparkException, Py4JJavaError) as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            log.warning(
                "Overwriting the %s failed midway. %s", name, _INJECTED_FAILURE_MESSAGE
            )
    summary_after_failure = summarize_stage("failed")
    for _, save, df in writes:
        save(df, latest_run.stamp)
    return summary_after_failure.union(summarize_stage("retried"))


def _inject_task_failure(df: DataFrame) -> DataFrame:
    """Append a partition whose task fails while the other tasks write their output."""
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        raise_error(_INJECTED_FAILURE_MESSAGE).alias("variable")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def _shift_back_one_week(settings: Settings) -> Settings:
    return replace(
        settings, latest_rn=settings.latest_rn + 1, previous_rn=settings.previous_rn + 1
    )
