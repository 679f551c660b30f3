"""Output table locations and writers for monitoring results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import LongType, StringType, StructField

from driftgauge.operators.history import upsert_by_keys
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.scratch import materialize, scratch_folder
from driftgauge.sources.tables import Table, is_path, open_table

DRIFT_TIMESTAMP_COLUMN = "run_timestamp"
CROSSTAB_TIMESTAMP_COLUMN = "created_at"
HISTORY_KEY = ("variable", "latest_version")

_VERSION_PARTITION_FIELD = StructField("latest_version", LongType())
_VARIABLE_PARTITION_FIELD = StructField("variable", StringType())


@dataclass(frozen=True)
class Outputs:
    """The path or catalog name of each output table."""

    drift_summary: str
    drift_history: str
    crosstab: str
    crosstab_history: str | None = None
    file_format: str = "parquet"

    @classmethod
    def under(cls, root: str, file_format: str = "parquet") -> "Outputs":
        """Build output locations under a directory or database, using the default table names."""
        prefix = f"{root.rstrip('/')}/" if is_path(root) else f"{root}."
        names = ("drift_summary", "drift_history", "crosstab", "crosstab_history")
        return cls(*[prefix + name for name in names], file_format)


class ResultStore:
    """Writes results to the output tables. Uses a new scratch directory if ``outputs`` is omitted."""

    def __init__(self, spark: SparkSession, outputs: Outputs | None = None):
        outputs = outputs or Outputs.under(scratch_folder(spark, "results"))
        self.outputs = outputs
        self.summary = open_table(
            spark, outputs.drift_summary, None, outputs.file_format
        )
        self.history = open_table(
            spark, outputs.drift_history, _VERSION_PARTITION_FIELD, outputs.file_format
        )
        self.crosstab = open_table(
            spark, outputs.crosstab, _VARIABLE_PARTITION_FIELD, outputs.file_format
        )
        self.crosstab_history = open_table(
            spark,
            outputs.crosstab_history or f"{outputs.crosstab}_history",
            _VERSION_PARTITION_FIELD,
            outputs.file_format,
        )

    def save_summary(
        self, drift_df: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Overwrite the drift summary's data and schema."""
        self.summary.overwrite(
            _with_timestamp(drift_df, DRIFT_TIMESTAMP_COLUMN, timestamp)
        )

    def add_summary_to_history(self) -> None:
        """Upsert the stored summary into the history table, so both have the same rows and timestamp."""
        upsert(self.history, self.summary.read(), HISTORY_KEY)

    def save_drift(
        self, drift_df: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Write one comparison to both the summary and history tables, computing it only once."""
        self.save_summary(drift_df, timestamp)
        self.add_summary_to_history()

    def save_history(
        self, drift_df: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Upsert any number of comparisons into the history table, leaving the summary unchanged."""
        df = _with_timestamp(drift_df, DRIFT_TIMESTAMP_COLUMN, timestamp)
        upsert(
            self.history, materialize(df) if self.history.exists() else df, HISTORY_KEY
        )

    def save_crosstab(
        self, crosstab_df: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Overwrite the crosstab's data and schema, partitioning by variable."""
        self.crosstab.overwrite(
            _with_timestamp(crosstab_df, CROSSTAB_TIMESTAMP_COLUMN, timestamp)
        )

    def save_crosstab_history(
        self, crosstabs_df: DataFrame, timestamp: datetime | None = None
    ) -> None:
        """Overwrite the crosstab history partition for each ``latest_version`` in the input."""
        df = _with_timestamp(crosstabs_df, CROSSTAB_TIMESTAMP_COLUMN, timestamp)
        self.crosstab_history.replace_partitions(df.hint("rebalance", "latest_version"))


def publish(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Overwrite the table at ``location`` and read it back. Defaults to a scratch directory prefixed with ``name``."""
    spark = df.sparkSession
    table = open_table(spark, location or scratch_folder(spark, name))
    table.overwrite(df)
    return table.read()


def upsert(table: Table, batch_df: DataFrame, key_columns: Sequence[str]) -> None:
    """Upsert the batch, replacing all existing rows with matching keys and creating the table if needed.

    Key columns must hold metadata, such as variables and versions, and include the partition column.
    Only the affected partitions are read and rewritten. Deletes and inserts happen in a single
    write, so a job that fails before committing leaves the table unchanged.

    If the table exists the batch is read twice, so it should be persisted or checkpointed.
    """
    partition_column = table.partition.name
    if table.exists():
        keys_df = batch_df.select(*key_columns)
        batch_keys = collect_metadata(keys_df.distinct())
        affected_df = table.read().filter(
            col(partition_column).isin({key[partition_column] for key in batch_keys})
        )
        distinct_keys_df = metadata_frame(
            table.spark, batch_keys, keys_df.schema.toDDL()
        )
        batch_df = upsert_by_keys(affected_df, batch_df, broadcast(distinct_keys_df))
    table.replace_partitions(batch_df.hint("rebalance", partition_column))


def _with_timestamp(
    df: DataFrame, column_name: str, timestamp: datetime | None
) -> DataFrame:
    return df.withColumn(column_name, lit(timestamp or datetime.now(UTC)))
