"""Read the commits, weekly snapshots, schemas and rows of the versioned feature table."""

import calendar
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, unix_micros

from driftgauge.errors import MissingSnapshotError
from driftgauge.functions.clock import utc_date
from driftgauge.functions.values import quoted
from driftgauge.operators.sides import union_snapshots
from driftgauge.settings import ColumnRules, Settings
from driftgauge.snapshots import VERSION, Comparison, Snapshot
from driftgauge.sources.folders import Folder
from driftgauge.sources.inputs import SCHEMAS, Inputs, Source, read_input
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.tables import is_path

LISTS_PER_READ = 200
"""Maximum number of version schemas collected to the driver per batch."""


class FeatureTable(ABC):
    """Base class for a wide, versioned feature table.

    The commit log is cached per instance, so all lookups on an instance see a consistent
    table state, even if a new commit lands during the run.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self.spark = spark
        self.inputs = inputs
        self._column_types: dict[int, dict[str, str]] = {}

    @abstractmethod
    def commit_log(self) -> DataFrame:
        """Return one row per version: ``table_version, commit_ts, commit_op, job_name``."""

    @abstractmethod
    def column_lists(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return the snapshots' column metadata: ``table_version, column_no, feature_name, declared_type``."""

    @abstractmethod
    def rows(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        """Return the union of the given snapshots (all by default), with a ``table_version`` column."""

    @cached_property
    def commits(self) -> list[Snapshot]:
        """All snapshots, in ascending version order."""
        log_df = self.commit_log()
        if self.inputs.since:
            log_df = log_df.filter(utc_date("commit_ts") >= self.inputs.since)
        log_df = log_df.select(
            VERSION, unix_micros("commit_ts"), "commit_op", "job_name"
        )
        return sorted(
            (Snapshot(*row) for row in collect_metadata(log_df)),
            key=lambda snapshot: snapshot.version,
        )

    @property
    def current(self) -> Snapshot:
        """The latest snapshot."""
        if not self.commits:
            raise MissingSnapshotError("The commit log is empty.")
        return self.commits[-1]

    @cached_property
    def weeks(self) -> list[Snapshot]:
        """The weekly snapshots, oldest first: the highest version committed on each UTC Monday."""
        latest_by_day = {
            commit.day: commit for commit in self.commits if not commit.is_preview
        }
        return [
            latest_by_day[day]
            for day in sorted(latest_by_day)
            if day.weekday() == calendar.MONDAY
        ]

    @cached_property
    def week_sizes(self) -> dict[Snapshot, int]:
        """The row count of each weekly snapshot."""
        return self.row_counts(self.weeks)

    @property
    def filled_weeks(self) -> list[Snapshot]:
        """The non-empty weekly snapshots, oldest first."""
        return [week for week in self.weeks if self.week_sizes[week]]

    def version(self, version_number: int) -> Snapshot:
        """Return the snapshot with the given version number."""
        for commit in self.commits:
            if commit.version == version_number:
                return commit
        raise MissingSnapshotError(f"The commit log has no version {version_number}.")

    def week(self, rank: int) -> Snapshot:
        """Return the weekly snapshot with the given rank, where 1 is the newest."""
        if not 1 <= rank <= len(self.weeks):
            raise MissingSnapshotError(
                f"No Monday snapshot number {rank}: the log has {len(self.weeks)}."
            )
        return self.weeks[-rank]

    def schemas(self, snapshots: Iterable[Snapshot]) -> dict[Snapshot, dict[str, str]]:
        """Return the ``column_types`` of each snapshot. Schemas are loaded lazily and cached."""
        snapshots = list(dict.fromkeys(snapshots))
        for batch in batched(
            [s for s in snapshots if s.version not in self._column_types],
            LISTS_PER_READ,
        ):
            schemas_by_version = {snapshot.version: {} for snapshot in batch}
            for column in sorted(
                collect_metadata(self.column_lists(batch)),
                key=lambda row: row.column_no,
            ):
                schemas_by_version[column.table_version][
                    column.feature_name
                ] = column.declared_type
            self._column_types |= schemas_by_version
        return {
            snapshot: self._column_types[snapshot.version] for snapshot in snapshots
        }

    def column_types(self, snapshot: Snapshot) -> dict[str, str]:
        """Return the declared type of each column in the snapshot, in schema order."""
        return self.schemas([snapshot])[snapshot]

    def shared_columns(self, snapshots: Iterable[Snapshot]) -> list[str]:
        """Return the columns common to all given snapshots, in the first snapshot's schema order."""
        first_schema, *other_schemas = self.schemas(snapshots).values()
        return [
            name
            for name in first_schema
            if all(name in schema for schema in other_schemas)
        ]

    def monitored(
        self, rules: ColumnRules, snapshots: Iterable[Snapshot] = ()
    ) -> tuple[str, ...]:
        """Return the current version's monitored columns that also exist in every given snapshot."""
        return rules.select(self.shared_columns([self.current, *snapshots]))

    def weekly_pair(
        self, settings: Settings, variables: Iterable[str] | None = None
    ) -> Comparison:
        """Build a comparison of the configured weekly snapshots. ``variables`` defaults to their monitored columns."""
        pair = self.week(settings.latest_rn), self.week(settings.previous_rn)
        return Comparison(
            *pair,
            (
                self.monitored(settings.rules, pair)
                if variables is None
                else tuple(variables)
            ),
        )

    def successive_pairs(
        self, snapshots: Sequence[Snapshot], rules: ColumnRules
    ) -> list[Comparison]:
        """Build a comparison for each pair of consecutive snapshots, on their shared monitored columns."""
        self.schemas([*self.commits[-1:], *snapshots])
        return [
            Comparison(latest, previous, self.monitored(rules, [latest, previous]))
            for previous, latest in pairwise(snapshots)
        ]

    def load(self, snapshot: Snapshot) -> DataFrame:
        """Read the table as of the given snapshot, with only that version's columns."""
        return self.rows([snapshot]).selectExpr(
            *map(quoted, self.column_types(snapshot))
        )

    def sides(self, comparison: Comparison) -> DataFrame:
        """Return the rows of both snapshots, with an ``on_latest`` flag marking those from the latest."""
        if comparison.latest == comparison.previous:
            on_latest = explode(lit([True, False]))
        else:
            on_latest = col(VERSION) == comparison.latest.version
        return self.rows(comparison.snapshots).withColumn("on_latest", on_latest)

    def row_counts(self, snapshots: Sequence[Snapshot]) -> dict[Snapshot, int]:
        """Return the row count of each snapshot."""
        counts_by_version = dict(
            collect_metadata(self.rows(snapshots).groupBy(VERSION).count())
        )
        return {
            snapshot: counts_by_version.get(snapshot.version, 0)
            for snapshot in snapshots
        }


class StackedTable(FeatureTable):
    """A single table holding all retained versions, with separate commit log and column metadata tables.

    Versions are selected with a literal predicate, which prunes partitions or Parquet row groups. For a
    directory partitioned by version, only the requested partitions and the latest one are opened.
    """

    def commit_log(self) -> DataFrame:
        return read_input(self.spark, self.inputs, "table_commits")

    def column_lists(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        columns_df = read_input(self.spark, self.inputs, "version_columns")
        return columns_df.filter(
            col(VERSION).isin([snapshot.version for snapshot in snapshots])
        )

    def rows(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        if snapshots is None:
            return self.rows(self.commits) if self.inputs.since else self._all_rows
        snapshots = list(snapshots)
        df = self._partition_rows(snapshots) if self._partitions else self._all_rows
        return df.filter(
            col(VERSION).isin([snapshot.version for snapshot in snapshots])
        )

    @cached_property
    def _all_rows(self) -> DataFrame:
        df = read_input(self.spark, self.inputs, "feature_snapshots")
        return df.withColumn(VERSION, col(VERSION).cast("bigint"))

    @cached_property
    def _partitions(self) -> dict[int, str]:
        location = self.inputs.location("feature_snapshots")
        paths = (
            Folder(self.spark, location).paths(f"{VERSION}=[0-9]*")
            if is_path(location)
            else ()
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def _partition_rows(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        versions = {
            max(self._partitions),
            *(snapshot.version for snapshot in snapshots),
        } & self._partitions.keys()
        reader = self.spark.read.options(
            mergeSchema=True, basePath=self.inputs.feature_snapshots
        )
        df = reader.parquet(
            *(self._partitions[version] for version in sorted(versions))
        )
        # An empty version has no files to infer its schema from.
        schemas = self.schemas(snapshots).values()
        missing_columns = {
            name: dtype
            for schema in schemas
            for name, dtype in schema.items()
            if name not in df.columns
        }
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in missing_columns.items()
        }
        return df.withColumns({**null_columns, VERSION: col(VERSION).cast("bigint")})


class TimeTravelTable(FeatureTable):
    """A catalog table whose format supports ``DESCRIBE HISTORY`` and ``versionAsOf``, such as Delta Lake."""

    def __init__(self, spark: SparkSession, inputs: Inputs):
        super().__init__(spark, inputs)
        self.name = inputs.location("feature_snapshots")
        self._versions: dict[int, DataFrame] = {}

    def history(self) -> DataFrame:
        """Return the table's native history, with at least ``version``, ``timestamp`` and ``operation``."""
        return self.spark.sql(f"DESCRIBE HISTORY {self.name}")

    def as_of(self, version: int) -> DataFrame:
        return self.spark.read.option("versionAsOf", version).table(self.name)

    def commit_log(self) -> DataFrame:
        history_df = self.history()
        job_name = col("job.jobName") if "job" in history_df.columns else lit(None)
        return history_df.select(
            col("version").cast("bigint").alias(VERSION),
            col("timestamp").alias("commit_ts"),
            col("operation").alias("commit_op"),
            job_name.cast("string").alias("job_name"),
        )

    def column_lists(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        columns = [
            (snapshot.version, position, *column)
            for snapshot in snapshots
            for position, column in enumerate(self.load(snapshot).dtypes, start=1)
        ]
        return metadata_frame(self.spark, columns, SCHEMAS["version_columns"])

    def load(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.version not in self._versions:
            self._versions[snapshot.version] = self.as_of(snapshot.version)
        return self._versions[snapshot.version]

    def rows(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        selected_snapshots = (
            self.commits if snapshots is None else list(dict.fromkeys(snapshots))
        )
        if not selected_snapshots:
            return self.rows([self.current]).filter(lit(False))
        return union_snapshots(
            [
                self.load(s).withColumn(VERSION, lit(s.version).cast("bigint"))
                for s in selected_snapshots
            ]
        )


def open_feature_table(spark: SparkSession, source: Source) -> FeatureTable:
    """Return the appropriate ``FeatureTable`` implementation for the source."""
    inputs = Inputs.of(source)
    return (TimeTravelTable if inputs.time_travel else StackedTable)(spark, inputs)
