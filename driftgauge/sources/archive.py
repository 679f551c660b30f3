"""A directory-based archive of independently readable feature table versions."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField

from driftgauge.snapshots import VERSION, Snapshot
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import SCHEMAS, Inputs
from driftgauge.sources.metadata import metadata_frame
from driftgauge.sources.tables import FolderTable

VERSIONS_PER_WRITE = 32
"""Maximum number of versions per write. Each task keeps one file open per version it encounters."""


class Archive:
    """A snapshot archive partitioned by version, usable as the source of any job that reads only the feature table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.paths = Inputs.of(folder)
        has_log = FolderTable(spark, self.paths.table_commits).exists()
        self.logged = (
            {commit.version: commit for commit in self.open().commits}
            if has_log
            else {}
        )

    def open(self) -> FeatureTable:
        return open_feature_table(self.spark, self.paths)

    def lacking(self, snapshots: Sequence[Snapshot]) -> list[Snapshot]:
        """Return the snapshots with no matching commit log entry, including those archived only as a preview."""
        return [
            snapshot
            for snapshot in snapshots
            if self.logged.get(snapshot.version) != snapshot
        ]

    def store(self, rows: DataFrame, schemas: dict[Snapshot, dict[str, str]]) -> None:
        """Overwrite the rows, schemas and commit log entries of the given versions, leaving others unchanged.

        The commit log is written last, so a version counts as archived only once it is fully written.
        """
        archived = [snapshot for snapshot in schemas if snapshot.version in self.logged]
        if any(
            snapshot.is_preview and not self.logged[snapshot.version].is_preview
            for snapshot in archived
        ):
            raise ValueError(
                "The archive already holds the committed version that this preview would replace."
            )
        snapshot_table = FolderTable(
            self.spark, self.paths.feature_snapshots, StructField(VERSION, LongType())
        )
        for snapshot in archived:
            # Dynamic partition overwrite would leave stale rows in place if the new version is empty.
            snapshot_table.clear_partition(snapshot.version)
        with _disable_write_sort(rows) as unsorted_df:
            for versions in batched(
                [snapshot.version for snapshot in schemas], VERSIONS_PER_WRITE
            ):
                snapshot_table.replace_partitions(
                    unsorted_df.filter(col(VERSION).isin(*versions))
                )
        if not snapshot_table.exists():
            # An empty partitioned write creates no files, but readers need one to infer the schema.
            snapshot_table.clear_partition(next(iter(schemas)).version)

        columns = [
            (snapshot.version, position, name, data_type)
            for snapshot, schema in schemas.items()
            for position, (name, data_type) in enumerate(schema.items(), start=1)
        ]
        commits = [
            (commit.version, commit.committed_at, commit.operation, commit.job_name)
            for commit in schemas
        ]
        for name, entries in (("version_columns", columns), ("table_commits", commits)):
            self._replace_entries(
                name, [snapshot.version for snapshot in schemas], entries
            )
        self.logged |= {snapshot.version: snapshot for snapshot in schemas}

    def _replace_entries(
        self, table_name: str, versions: list[int], entries: list[tuple]
    ) -> None:
        table = FolderTable(self.spark, self.paths.location(table_name))
        entries_df = metadata_frame(self.spark, entries, SCHEMAS[table_name])
        if table.exists():
            entries_df = entries_df.unionByName(
                table.read().filter(~col(VERSION).isin(versions))
            )
        table.overwrite(entries_df.coalesce(1))


@contextmanager
def _disable_write_sort(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the DataFrame in a new session that uses concurrent output writers to skip the pre-write sort.

    Spark reads this setting at both planning and execution time, so changing it in the
    caller's session could break a write in another thread.
    """
    spark = rows.sparkSession
    view_name = f"archived_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    # A reused session can hold core settings such as spark.driver.memory, which Spark would otherwise reject.
    write_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    # A task falls back to sorting as soon as it has this many files open.
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", VERSIONS_PER_WRITE + 1
    )
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
