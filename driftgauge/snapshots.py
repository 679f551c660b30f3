"""Metadata classes for table versions and their comparisons. They hold no customer data."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

VERSION = "table_version"
"""Column identifying each row's table version in a union of snapshots."""

PREVIEW_JOB = "driftgauge preview"
"""Job name that marks an uncommitted preview version in an archive's commit log."""

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Snapshot:
    """Commit metadata for one version of the feature table."""

    version: int
    commit_micros: int
    operation: str | None = None
    job_name: str | None = None

    @property
    def committed_at(self) -> datetime:
        return EPOCH + timedelta(microseconds=self.commit_micros)

    @property
    def day(self) -> date:
        """The UTC commit date, which also identifies the week of a weekly snapshot."""
        return self.committed_at.date()

    @property
    def is_preview(self) -> bool:
        return self.job_name == PREVIEW_JOB


@dataclass(frozen=True)
class Comparison:
    """Two snapshots and the columns on which they are compared."""

    latest: Snapshot
    previous: Snapshot
    variables: tuple[str, ...] = ()

    @property
    def snapshots(self) -> tuple[Snapshot, Snapshot]:
        return self.latest, self.previous


def distinct_snapshots(comparisons: Iterable[Comparison]) -> list[Snapshot]:
    """Return the distinct snapshots across all comparisons."""
    return list(
        dict.fromkeys(
            snapshot for comparison in comparisons for snapshot in comparison.snapshots
        )
    )


def distinct_variables(comparisons: Iterable[Comparison]) -> list[str]:
    """Return the distinct column names across all comparisons."""
    return list(
        dict.fromkeys(
            name for comparison in comparisons for name in comparison.variables
        )
    )
