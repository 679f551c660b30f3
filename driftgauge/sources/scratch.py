"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftgauge.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="driftgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


class IterationStateStore:
    """Persists the state of an iterative job as Parquet after each iteration.

    Checkpoints are unsuitable because they retain the plan's size estimate. Each self-join squares
    that estimate until query planning alone takes minutes. Parquet files report their actual size.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: Folder | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the new state and read it back. The previous state is deleted and must no longer be used."""
        state_dir = Folder(self._spark, scratch_folder(self._spark, "step"))
        df.write.parquet(state_dir.location)
        if self._latest:
            self._latest.delete()
        self._latest = state_dir
        return self._spark.read.schema(df.schema).parquet(state_dir.location)
