"""Resolve settings into the snapshots and columns each monitor compares, and validate that it can run."""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from driftgauge.errors import (
    MissingIdColumnError,
    NoCategoricalColumnsError,
    NoMonitoredColumnsError,
)
from driftgauge.operators.cardinality import CardinalityProfile
from driftgauge.settings import Settings
from driftgauge.snapshots import VERSION, Comparison, distinct_snapshots
from driftgauge.sources.feature_table import FeatureTable

log = logging.getLogger(__name__)


class Scope:
    """Settings resolved against a table. Pins the snapshot pair used by both monitors.

    Raises ``MissingSnapshotError`` if either weekly snapshot is missing.
    """

    def __init__(self, table: FeatureTable, settings: Settings):
        self.table = table
        self.settings = settings
        self.pair = table.weekly_pair(settings)
        self._shared = table.shared_columns(self.pair.snapshots)
        self._census: CardinalityProfile | None = None

    @staticmethod
    def shared_census(
        table: FeatureTable, scopes: Collection["Scope"]
    ) -> CardinalityProfile:
        """Count the distinct values that several scopes need in one scan, and give each of them the result."""
        probe_versions = []
        for scope in scopes:
            if not any(
                snapshot.version in probe_versions for snapshot in scope.pair.snapshots
            ):
                probe_versions.append(scope.pair.latest.version)
        profile = CardinalityProfile(
            table.rows(distinct_snapshots(scope.pair for scope in scopes)),
            columns=sorted({name for scope in scopes for name in scope.candidates}),
            by=VERSION,
            ceiling=max(
                (scope.settings.max_cardinality for scope in scopes), default=0
            ),
            probed=probe_versions,
        )
        for scope in scopes:
            scope._census = profile
        return profile

    @property
    def census(self) -> CardinalityProfile:
        """The distinct values of the ``candidates``. Scans the data on first use."""
        return self._census or self.shared_census(self.table, [self])

    def take_census_with(self, counts: DataFrame) -> None:
        """Build the cardinality profile now, reusing per-version ``counts`` to avoid rescanning monitored columns."""
        snapshot_rows = self.table.rows(self.pair.snapshots)
        precomputed_counts = (self.pair.variables, counts)
        max_cardinality = self.settings.max_cardinality
        probe_versions = [self.pair.latest.version]
        self._census = CardinalityProfile(
            snapshot_rows,
            self.candidates,
            VERSION,
            max_cardinality,
            probe_versions,
            precomputed_counts,
        )

    @property
    def skipped(self) -> tuple[str, ...]:
        """Columns that are monitored in the current table but missing from one of the snapshots."""
        monitored_columns = self.table.monitored(self.settings.rules)
        return tuple(
            name for name in monitored_columns if name not in self.pair.variables
        )

    @property
    def candidates(self) -> list[str]:
        """Candidate columns for the crosstab: those present in both snapshots, except the ID column."""
        return sorted(name for name in self._shared if name != self.settings.id_column)

    @property
    def categorical(self) -> tuple[str, ...]:
        """Candidate columns whose distinct count is within the configured cardinality range."""
        versions = [snapshot.version for snapshot in self.pair.snapshots]
        min_cardinality = self.settings.min_cardinality
        max_cardinality = self.settings.max_cardinality
        return self.census.within_range(
            versions, self.candidates, min_cardinality, max_cardinality
        )

    def for_drift(self) -> Comparison:
        """Return the drift comparison. Raises if there are no monitored columns to compare."""
        if not self.pair.variables:
            raise NoMonitoredColumnsError()
        return self.pair

    def for_crosstab(self) -> Comparison:
        """Return the crosstab comparison. Raises if a snapshot lacks the ID column or no column is categorical."""
        if self.settings.id_column not in self._shared:
            raise MissingIdColumnError(self.settings.id_column)
        if not self.categorical:
            raise NoCategoricalColumnsError(
                self.settings.min_cardinality, self.settings.max_cardinality
            )
        return replace(self.pair, variables=self.categorical)

    def report_skipped(self, run_name: str) -> None:
        """Log the skipped columns, if there are any."""
        if self.skipped:
            log.warning(
                "%s skips columns that a snapshot lacks: %s",
                run_name,
                ", ".join(self.skipped),
            )
