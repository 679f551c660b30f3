"""Backfill the drift and crosstab history for every pair of consecutive weeks."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftgauge.errors import MonitorError
from driftgauge.operators.crosstab import format_crosstab, successive_transitions
from driftgauge.operators.drift import format_drift_report
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import get_compared_shares
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import distinct_snapshots
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata
from driftgauge.sources.outputs import (
    CROSSTAB_TIMESTAMP_COLUMN,
    DRIFT_TIMESTAMP_COLUMN,
    Outputs,
    ResultStore,
)
from driftgauge.sources.tables import Table

log = logging.getLogger(__name__)


def drift_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Idempotently rebuild the drift history for all weeks, reading each snapshot once.

    With ``only_missing``, backfill only the weeks missing from the history, reading just the snapshots they need.
    """
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)
    processed_versions = _stored_versions(store.history) if only_missing else ()
    pairs = [
        pair
        for pair in table.successive_pairs(table.weeks, settings.rules)
        if pair.latest.version not in processed_versions
    ]
    store.save_history(
        format_drift_report(get_compared_shares(table, pairs), settings.threshold)
    )
    return store.history.read().drop(DRIFT_TIMESTAMP_COLUMN)


def crosstab_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    outputs: Outputs | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Build the crosstab history for all weeks, partitioned by ``latest_version``.

    Each pair of weeks has its own categorical columns. Pairs that fail the weekly run's validation are
    logged and skipped. With ``only_missing``, backfill only the weeks missing from the history.
    """
    table = open_feature_table(spark, source)
    store = ResultStore(spark, outputs)
    processed_versions = (
        _stored_versions(store.crosstab_history) if only_missing else ()
    )
    pairs = table.successive_pairs(table.weeks, settings.rules)
    pending_ranks = [
        len(pairs) - index
        for index, pair in enumerate(pairs)
        if pair.latest.version not in processed_versions
    ]
    scopes = [
        Scope(table, replace(settings, latest_rn=rn, previous_rn=rn + 1))
        for rn in pending_ranks
    ]
    profile = Scope.shared_census(table, scopes)
    comparisons = []
    for scope in scopes:
        try:
            comparisons.append(scope.for_crosstab())
        except MonitorError as error:
            log.warning(
                "The week of %s has no crosstab. %s", scope.pair.latest.day, error
            )

    transitions = successive_transitions(
        table.rows(distinct_snapshots(comparisons)),
        settings.id_column,
        comparisons,
        profile,
    )
    store.save_crosstab_history(format_crosstab(transitions))
    return store.crosstab_history.read().drop(CROSSTAB_TIMESTAMP_COLUMN)


def _stored_versions(history: Table) -> set[int]:
    version_rows = (
        collect_metadata(history.read().select("latest_version").distinct())
        if history.exists()
        else ()
    )
    return {version for (version,) in version_rows}
