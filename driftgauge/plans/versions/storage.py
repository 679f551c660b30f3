"""Jobs that archive feature table versions and preview the next version."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftgauge.operators.merge import apply_updates
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import PREVIEW_JOB, VERSION, Snapshot
from driftgauge.sources.archive import Archive
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source, read_input
from driftgauge.sources.scratch import scratch_folder
from driftgauge.sources.tables import conform_to_schema

# The features that the change feed is allowed to write.
MERGED_FEATURES = (
    "ind_age_band",
    "ind_occupation",
    "ind_employer",
    "ind_loyalty_tier",
    "ind_channel",
    "ind_engagement",
    "ind_payment_method",
)


def snapshot_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    archive: str | None = None,
) -> DataFrame:
    """Store the feature table by version in the ``archive`` directory, and read back the previous week's snapshot.

    Only versions missing from the archive are copied. The result uses the merged schema of all
    versions, with nulls for columns missing from the loaded version.
    """
    table = open_feature_table(spark, source)
    previous_snapshot = table.week(settings.previous_rn)
    snapshot_archive = Archive(spark, archive or scratch_folder(spark, "archive"))
    if missing_commits := snapshot_archive.lacking(table.commits):
        snapshot_archive.store(
            table.rows(missing_commits), table.schemas(missing_commits)
        )
    archived_table = snapshot_archive.open()
    snapshot_df = archived_table.load(archived_table.version(previous_snapshot.version))
    return conform_to_schema(
        snapshot_df.withColumn(VERSION, lit(previous_snapshot.version)),
        table.rows().schema,
    )


def update_merge_snapshot(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    features: Sequence[str] = MERGED_FEATURES,
    archive: str | None = None,
) -> DataFrame:
    """Merge the updates since the last commit into the current snapshot to preview the next version.

    The full result is stored as a new version in the ``archive`` directory; the source is not
    modified. A preview is never treated as a weekly snapshot, and is superseded once the committed
    version with the same number is archived. Returns the preview's ids and merged features.
    """
    table = open_feature_table(spark, source)
    current = table.current
    pending_updates_df = read_input(spark, source, "feature_updates").filter(
        col("event_ts") > lit(current.committed_at)
    )
    merged_df = apply_updates(
        table.rows([current]), pending_updates_df, settings.id_column, features
    )

    preview = Snapshot(
        current.version + 1, time.time_ns() // 1000, "MERGE", PREVIEW_JOB
    )
    snapshot_archive = Archive(spark, archive or scratch_folder(spark, "archive"))
    preview_df = merged_df.withColumn(VERSION, lit(preview.version).cast("bigint"))
    snapshot_archive.store(preview_df, {preview: table.column_types(current)})
    return (
        snapshot_archive.open()
        .rows([preview])
        .select(settings.id_column, settings.household_column, *features)
    )
