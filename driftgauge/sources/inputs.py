"""Input table locations and read schemas."""

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftgauge.sources.folders import Folder
from driftgauge.sources.tables import is_path

# The feature table is omitted because its schema evolves and is inferred on each run.
SCHEMAS = {
    "table_commits": "table_version bigint, commit_ts timestamp, commit_op string, job_name string",
    "version_columns": "table_version bigint, column_no int, feature_name string, declared_type string",
    "monitor_configs": (
        "config_id bigint, team string, rn1 int, rn2 int, drift_threshold double, id_column string, "
        "prefixes array<string>, exclude_suffixes array<string>, exclude_columns array<string>, "
        "min_cardinality int, max_cardinality int"
    ),
    "feature_updates": (
        "update_id bigint, customer_id bigint, event_ts timestamp, received_ts timestamp, "
        "source_system string, change_kind string, feature_name string, new_value string"
    ),
    "marketing_models": (
        "model_id bigint, model_name string, is_live boolean, trained_at timestamp, "
        "model_inputs array<struct<feature_name:string,importance:double>>"
    ),
    "campaign_contacts": (
        "contact_id bigint, customer_id bigint, model_id bigint, contacted_at timestamp, "
        "score double, responded boolean"
    ),
    "past_alerts": (
        "alert_id bigint, alerted_at timestamp, variable string, category string, previous_type string, "
        "latest_type string, cause string, "
        "transitions array<struct<previous_label:string,latest_label:string,customers:bigint,fed:bigint>>"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """The Parquet path or catalog name of each input table. A job requires only the tables it reads.

    If ``time_travel`` is set, ``feature_snapshots`` names a catalog table with native version history,
    and ``table_commits`` and ``version_columns`` are not used. If ``since`` is set, jobs ignore
    versions committed before that date.

    ``value_counts`` names a table in which the drift jobs cache each version's value counts. If set,
    counts are computed once per snapshot instead of being recomputed by every job each week.
    """

    feature_snapshots: str | None = None
    table_commits: str | None = None
    version_columns: str | None = None
    monitor_configs: str | None = None
    feature_updates: str | None = None
    marketing_models: str | None = None
    campaign_contacts: str | None = None
    past_alerts: str | None = None
    time_travel: bool = False
    since: date | None = None
    value_counts: str | None = None

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        """Resolve a source: an ``Inputs`` instance, a directory of ``<table>.parquet`` entries, or a database name."""
        if isinstance(source, Inputs):
            return source
        root = os.path.abspath(source) if isinstance(source, os.PathLike) else source
        tables = ["feature_snapshots", *SCHEMAS]
        if is_path(root):
            return cls(
                **{table: f"{root.rstrip('/')}/{table}.parquet" for table in tables}
            )
        return cls(**{table: f"{root}.{table}" for table in tables})

    def location(self, table: str) -> str:
        location = getattr(self, table)
        if location is None:
            raise ValueError(
                f"This job reads {table}, but the inputs give no location for it."
            )
        return location


Source = Inputs | str | os.PathLike


def has_input(spark: SparkSession, source: Source, table: str) -> bool:
    """Return whether an optional input table is configured and exists."""
    location = getattr(Inputs.of(source), table)
    if location is None:
        return False
    return (
        Folder(spark, location).exists()
        if is_path(location)
        else spark.catalog.tableExists(location)
    )


def read_input(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table from the catalog or a Parquet path."""
    location = Inputs.of(source).location(table)
    if not is_path(location):
        return spark.table(location)
    reader = (
        spark.read.schema(SCHEMAS[table])
        if table in SCHEMAS
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(location)
