"""Read and write path-based and catalog tables through a common interface."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from driftgauge.functions.values import quoted
from driftgauge.sources.folders import Folder
from driftgauge.sources.metadata import metadata_frame
from driftgauge.sources.scratch import materialize

_VISIBLE_FILES_GLOB = "[^_.]*"
_EDITION, _CURRENT = "edition", "current"
_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_MODE_LOCK = threading.Lock()


def is_path(location: str) -> bool:
    """Return whether the location is a path (contains a slash) rather than a catalog name."""
    return "/" in location


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align the DataFrame to the schema by column name, filling missing columns with nulls."""
    return df.to(schema.toNullable())


class Table(ABC):
    """Base class for a readable and writable table, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: StructField | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = location
        self.partition = partition
        self.file_format = file_format

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows that match the table's schema, creating the table if needed."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and the schema. Readers see the old table until the new one is fully written.

        A failed write leaves the table unchanged and needs no cleanup. ``df`` may be derived from the table itself.
        """

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, in a single write.

        Creates the table if needed. Columns are matched by name: new columns are added to the table, and
        those missing from ``df`` are filled with nulls. ``df`` may be derived from the table itself.
        """

    @abstractmethod
    def clear_partition(self, value: int | str) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.partitionBy(self.partition.name) if self.partition else writer

    def _wrong_layout(self) -> ValueError:
        return ValueError(
            f"{self.location} is not partitioned by {self.partition.name} alone, so a part of it cannot "
            "be replaced safely. Copy it into a table that is."
        )


class FolderTable(Table):
    """A path-based table whose schema is merged from its data files.

    Spark stages a dynamic partition overwrite and commits it only on success. To give unpartitioned
    tables the same guarantee, ``overwrite`` stores them in a single partition, ``edition=current``.
    """

    _written_schema: StructType | None = None

    def exists(self) -> bool:
        return self._folder.count(_VISIBLE_FILES_GLOB) > 0

    def read(self) -> DataFrame:
        schema = self._written_schema or self._stored_schema()
        df = self.spark.read.format(self.file_format).schema(schema).load(self.location)
        return df.selectExpr(*map(quoted, schema.names))

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.location)
        self._written_schema = df.schema

    def overwrite(self, df: DataFrame) -> None:
        column = self.partition.name if self.partition else _EDITION
        if (
            self._folder.count(_VISIBLE_FILES_GLOB)
            > self._folder.count(f"{{part-*,{column}=*}}")
            or self._folder.is_file()
        ):
            raise ValueError(
                f"{self.location} holds something other than this table, and is left as it is."
            )
        has_unpartitioned_files = self._folder.count("part-*") > 0
        output_df = (
            df if self.partition else df.select("*", lit(_CURRENT).alias(_EDITION))
        )
        # Only a static overwrite replaces unpartitioned files. It deletes them up front, so materialize first.
        output_df, mode = (
            (materialize(output_df), "static")
            if has_unpartitioned_files
            else (output_df, "dynamic")
        )

        old_files = self._folder.paths(f"{column}=*/part-*")
        self._writer(output_df).partitionBy(column).option(
            "partitionOverwriteMode", mode
        ).save(self.location)
        self._written_schema = df.schema
        stale_files = old_files and old_files & self._folder.paths(f"{column}=*/part-*")
        for partition_path in {path.rpartition("/")[0] for path in stale_files}:
            self._write_no_rows(partition_path)
        if not self.partition and not self.exists():
            self._write_no_rows(f"{self.location}/{_EDITION}={_CURRENT}")

    def replace_partitions(self, df: DataFrame) -> None:
        exists = self.exists()
        if exists and not self._folder.count(f"{self.partition.name}=*"):
            raise self._wrong_layout()
        if exists or self._written_schema:
            existing_schema = self._written_schema or self._stored_schema()
            df = conform_to_schema(
                df,
                StructType(existing_schema.fields + _added_fields(existing_schema, df)),
            )
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(self.location)
        self._written_schema = df.schema

    def clear_partition(self, value: int | str) -> None:
        self._write_no_rows(f"{self.location}/{self.partition.name}={value}")

    def _write_no_rows(self, partition_path: str) -> None:
        empty_df = metadata_frame(
            self.spark, [], (self._written_schema or self._stored_schema()).toDDL()
        )
        empty_df = empty_df.drop(self.partition.name) if self.partition else empty_df
        empty_df.write.save(partition_path, self.file_format, "overwrite")

    def _stored_schema(self) -> StructType:
        """Return the merged file schema, using the partition column's declared type instead of the inferred one."""
        inferred_schema = (
            self.spark.read.format(self.file_format)
            .load(self.location, mergeSchema=True)
            .schema
        )
        overrides = {self.partition.name: self.partition} if self.partition else {}
        return StructType(
            [
                overrides.get(field.name, field)
                for field in inferred_schema
                if field.name != _EDITION
            ]
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)


class CatalogTable(Table):
    """A table registered in the session catalog, so dashboards can query it by name.

    ``overwrite`` alternates between the backing tables ``<name>__a`` and ``<name>__b``, then points
    the view ``<name>`` at the newly written one.
    """

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def read(self) -> DataFrame:
        return self.spark.table(self.location)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").saveAsTable(self.location)

    def overwrite(self, df: DataFrame) -> None:
        properties_df = (
            self.spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [self.location])
            if self.exists()
            else None
        )
        active = (
            "b"
            if properties_df is None
            else dict(properties_df.collect()).get(_EDITION)
        )
        if active is None:
            # A view cannot replace a table created elsewhere, so materialize first and overwrite it in place.
            self._writer(materialize(df)).option("overwriteSchema", True).saveAsTable(
                self.location
            )
            return
        standby = "a" if active == "b" else "b"
        table = (
            f"{self.location[:-1]}__{standby}`"
            if self.location.endswith("`")
            else f"{self.location}__{standby}"
        )
        # Create the table empty first, since a failed create can leave a directory that blocks retries.
        self._writer(df.limit(0)).option("overwriteSchema", True).saveAsTable(table)
        self._writer(df).mode("append").saveAsTable(table)
        properties_clause = f"TBLPROPERTIES ('{_EDITION}' = '{standby}')"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.location} {properties_clause} AS SELECT * FROM {table}"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        if not self.exists():
            self._writer(df).mode("errorifexists").saveAsTable(self.location)
            return
        columns = self.spark.catalog.listColumns(self.location)
        if [column.name for column in columns if column.isPartition] != [
            self.partition.name
        ]:
            raise self._wrong_layout()
        if new_fields := _added_fields(self.read().schema, df):
            new_columns_ddl = StructType(new_fields).toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_columns_ddl})",
                [self.location],
            )
        with _dynamic_partition_overwrite(df.sparkSession):
            conform_to_schema(df, self.read().schema).write.insertInto(
                self.location, overwrite=True
            )

    def clear_partition(self, value: int | str) -> None:
        empty_df = metadata_frame(
            self.spark, [], self.read().drop(self.partition.name).schema.toDDL()
        )
        partition_spec = f"PARTITION ({quoted(self.partition.name)} = {value!r})"
        self.spark.sql(
            f"INSERT OVERWRITE {self.location} {partition_spec} SELECT * FROM {{nothing}}",
            nothing=empty_df,
        )


def open_table(
    spark: SparkSession,
    location: str,
    partition: StructField | None = None,
    file_format: str = "parquet",
) -> Table:
    """Return a ``FolderTable`` for a path or a ``CatalogTable`` for a catalog name."""
    table_cls = FolderTable if is_path(location) else CatalogTable
    return table_cls(spark, location, partition, file_format)


def _added_fields(existing_schema: StructType, df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if field.name not in existing_schema.names]


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable dynamic partition overwrite for the session.

    ``insertInto`` reads this mode only from the session config. The lock prevents one thread from
    resetting it while another is writing.
    """
    with _OVERWRITE_MODE_LOCK:
        previous_mode = spark.conf.get(_OVERWRITE_MODE_SETTING)
        spark.conf.set(_OVERWRITE_MODE_SETTING, "dynamic")
        try:
            yield
        finally:
            spark.conf.set(_OVERWRITE_MODE_SETTING, previous_mode)
