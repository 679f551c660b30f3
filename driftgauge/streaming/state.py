"""State that streaming monitors persist between micro-batches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.scratch import materialize
from driftgauge.sources.tables import FolderTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    This implements ``dropDuplicates`` as an aggregation, so duplicates are combined before the shuffle
    and a message delivered millions of times does not cause task skew. In a streaming query,
    ``current_timestamp`` is the batch timestamp, which stays the same when the batch is retried.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class RunningTotals:
    """Cumulative aggregates whose update cost does not grow with the number of batches.

    ``merge`` aggregates rows and must accept its own output. Even and odd batches write to separate
    folders, each reading the previous totals from the other, which makes batch retries idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.folder = folder
        self.merge = merge

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the totals up to and including this batch, and read them back from storage."""
        schema = self.merge(df).schema
        reader = self.spark.read.schema(schema)
        if batch_id:
            previous_totals = reader.parquet(
                _batch_parity_path(self.folder, batch_id - 1)
            )
        else:
            previous_totals = metadata_frame(self.spark, [], schema.toDDL())
        totals = self.merge(previous_totals.unionByName(df.select(schema.names)))
        totals.write.parquet(_batch_parity_path(self.folder, batch_id), "overwrite")
        return reader.parquet(_batch_parity_path(self.folder, batch_id))


class BatchLog:
    """A table partitioned by ``batch``. A retried batch overwrites its partition, so writes are idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schema: StructType | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and read it back from storage."""
        self._schema = df.schema
        df.write.parquet(self._partition(batch_id), "overwrite")
        return self._read(self._partition(batch_id))

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return FolderTable(self.spark, self.folder).exists()

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._read(self.folder)

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(path)


class KeyedState:
    """Compacted per-key state stored in hash buckets. A batch reads only the buckets containing its keys.

    ``merge`` compacts rows, keeps at least one per key, and must accept its own output. Each bucket
    alternates between two ``turn`` partitions, and even and odd batches keep separate manifests of the
    active ones, so a retried batch starts from the same state. As in Spark's own state store, the
    bucket count is fixed by the number of shuffle partitions in the first batch.
    """

    _LIST = "bucket bigint, turn bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        first_batch: int = 0,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.merge = merge
        self.first_batch = first_batch

    def add(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a stored or checkpointed batch into the state and return the affected buckets before and after."""
        manifest = self._turns_before(batch_id)
        bucket = pmod(xxhash64(*self.keys), lit(len(manifest)))
        old_entries = {
            bucket_id: manifest[bucket_id]
            for (bucket_id,) in collect_metadata(df.select(bucket).distinct())
        }
        old_state = self._read(old_entries, df.schema)
        new_entries = {
            bucket_id: 1 if turn == 0 else 0 for bucket_id, turn in old_entries.items()
        }
        turn = bucket.isin(
            [bucket_id for bucket_id in new_entries if new_entries[bucket_id]]
        ).cast("int")

        merged = self.merge(old_state.unionByName(df)).withColumns(
            {"bucket": bucket, "turn": turn}
        )
        writer = merged.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.folder}/rows", "overwrite", partitionBy=["bucket", "turn"]
        )
        manifest_df = metadata_frame(
            self.spark, (manifest | new_entries).items(), self._LIST
        )
        manifest_df.coalesce(1).write.parquet(
            _batch_parity_path(self.folder, batch_id), "overwrite"
        )
        return old_state, self._read(new_entries, df.schema)

    def before_and_after(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Merge a batch and return the state rows for its keys, with ``sign`` -1 before the merge and +1 after.

        Counting per key and sign, then taking the signed sum, gives the delta to apply to the
        published counts. Keys that are not in the batch are not recomputed.
        """
        df = materialize(df)
        old_state, new_state = self.add(batch_id, df)
        signed_state = old_state.withColumn("sign", lit(-1)).union(
            new_state.withColumn("sign", lit(1))
        )
        return lookup_join(
            signed_state, measure_frame(df.select(self.keys).distinct()), self.keys
        )

    def _turns_before(self, batch_id: int) -> dict[int, int | None]:
        """Return the manifest before this batch: each bucket's active ``turn`` partition, or None if it is empty."""
        if batch_id == self.first_batch:
            return dict.fromkeys(
                range(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            )
        return dict(
            collect_metadata(
                self.spark.read.schema(self._LIST).parquet(
                    _batch_parity_path(self.folder, batch_id - 1)
                )
            )
        )

    def _read(
        self, manifest: Mapping[int, int | None], schema: StructType
    ) -> DataFrame:
        partitions = [
            f"bucket={bucket}/turn={turn}"
            for bucket, turn in manifest.items()
            if turn is not None
        ]
        if not partitions:
            return metadata_frame(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/rows/{name}" for name in partitions)
        )


def _batch_parity_path(folder: str, batch_id: int) -> str:
    return f"{folder}/{'odd' if batch_id % 2 else 'even'}"
