"""Change feed ingestion: message validation, update volume monitoring and source inactivity detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    first,
    lag,
    lit,
    struct,
    timestamp_micros,
    when,
)

from driftgauge.functions.clock import MICROS_PER_HOUR, elapsed_micros, period_number
from driftgauge.operators.feed import is_late
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize
from driftgauge.sources.tables import FolderTable
from driftgauge.streaming.jobs import StreamJob, run_stream_job
from driftgauge.streaming.state import BatchLog, RunningTotals, deduplicate_stream

# Validation regex for each declared type. Types not listed here accept any string.
VALUE_PATTERNS = {
    "boolean": "true|false",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}

ACCEPTED = "accepted"


class UpdateIngestion(StreamJob):
    """Writes each update exactly once, either to ``accepted`` or to ``quarantine`` with a rejection reason.

    The deduplication state holds only update IDs. Payloads bypass the state store and are matched to their IDs per batch.
    """

    def __init__(self, table: FeatureTable, folder: str | None = None):
        super().__init__(table.spark, folder)
        self.column_types = table.column_types(table.current)
        self.accepted = BatchLog(self.spark, f"{self.folder}/accepted")
        self.quarantine = BatchLog(self.spark, f"{self.folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream.select("update_id", struct("*").alias("message"))
        new_ids = deduplicate_stream(stream.select("update_id")).withColumn(
            "is_new", lit(True)
        )
        return messages.unionByName(new_ids, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = (
            batch.groupBy("update_id")
            .agg(
                first("message", ignorenulls=True).alias("message"),
                bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
            .select("message.*")
        )
        validated = materialize(
            new_messages.withColumns({"verdict": self._verdict(), "is_late": is_late()})
        )
        self.accepted.write(batch_id, validated.filter(col("verdict") == ACCEPTED))
        self.quarantine.write(batch_id, validated.filter(col("verdict") != ACCEPTED))

    def result(self) -> DataFrame:
        return (
            self.accepted.read()
            .unionByName(self.quarantine.read())
            .select("update_id", "verdict", "is_late")
        )

    def _verdict(self) -> Column:
        feature = col("feature_name")
        type_mismatch = lit(False)
        for data_type, pattern in VALUE_PATTERNS.items():
            feature_names = [
                name
                for name, declared_type in self.column_types.items()
                if declared_type == data_type
            ]
            type_mismatch |= feature.isin(feature_names) & ~col("new_value").rlike(
                rf"\A(?:{pattern})\z"
            )
        value_verdict = when(type_mismatch, "bad_value").otherwise(ACCEPTED)
        set_verdict = when(
            feature.isin(list(self.column_types)), value_verdict
        ).otherwise("unknown_feature")
        return (
            when(col("customer_id").isNull(), "no_customer")
            .when(col("event_ts").isNull(), "no_time")
            .when(col("change_kind") == "delete", ACCEPTED)
            .when(col("change_kind") == "set", set_verdict)
            .otherwise("bad_kind")
        )


class UpdateSpikeMonitor(StreamJob):
    """Maintains hourly update counts per feature and flags spikes against a trailing 24-hour baseline.

    An hour is a spike if its count is at least ``min_updates`` and exceeds ``factor`` times the hourly
    average of the preceding 24 hours. Late updates are filtered using their event and received
    timestamps, because a watermark would make the result depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_updates: int = 10,
        factor: float = 5,
    ):
        super().__init__(spark, folder)
        self.min_updates = min_updates
        self.factor = factor
        self.counts = RunningTotals(spark, f"{self.folder}/counts", _sum_hourly_counts)
        self.hours = FolderTable(spark, f"{self.folder}/hourly_updates")

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.filter((col("change_kind") == "set") & ~is_late()).dropna(
            subset=["feature_name", "event_ts"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = period_number("event_ts", MICROS_PER_HOUR).alias("hour")
        cleared = col("new_value").isNull().cast("int").alias("cleared")
        return deduplicate_stream(
            stream.select("update_id", "feature_name", hour, cleared)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.counts.add(batch_id, batch.withColumn("updates", lit(1)))
        baseline_window = (
            Window.partitionBy("feature_name").orderBy("hour").rangeBetween(-24, -1)
        )
        updates = col("updates")
        self.hours.overwrite(
            counts.select(
                "feature_name",
                timestamp_micros(col("hour") * MICROS_PER_HOUR).alias("hour_start"),
                updates,
                "cleared",
                coalesce(F.sum(updates).over(baseline_window), lit(0)).alias(
                    "day_before"
                ),
            ).withColumn(
                "spike",
                (updates >= self.min_updates)
                & (updates * 24 > col("day_before") * self.factor),
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class SourceInactivityMonitor(StreamJob):
    """Sessionizes each source system's updates into activity periods, split at gaps longer than ``gap_hours``.

    Updates are pre-aggregated into time buckets of ``gap_hours``, which cannot contain a longer gap.
    Periods are built from those buckets, which avoids sorting the updates of a high-volume source.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, gap_hours: int = 6
    ):
        super().__init__(spark, folder)
        self.gap = gap_hours * MICROS_PER_HOUR
        self.slots = RunningTotals(spark, f"{self.folder}/slots", self._merge_slots)
        self.periods = FolderTable(spark, f"{self.folder}/periods")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(
                "update_id", "source_system", "received_ts", is_late().alias("late")
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update_spans = batch.withColumns(
            {
                "first_received": col("received_ts"),
                "last_received": col("received_ts"),
                "updates": lit(1),
                "late_updates": col("late").cast("int"),
            }
        )
        source_window = Window.partitionBy("source_system").orderBy("first_received")
        gap_micros = elapsed_micros(
            lag("last_received").over(source_window), "first_received"
        )
        sessionized = (
            self.slots.add(batch_id, update_spans)
            .withColumn("after_silence", gap_micros > self.gap)
            .withColumn("period", count_if("after_silence").over(source_window))
        )
        self.periods.overwrite(
            _merge_spans(sessionized, col("period")).withColumn(
                "silence_hours", gap_micros / MICROS_PER_HOUR
            )
        )

    def result(self) -> DataFrame:
        return self.periods.read()

    def _merge_slots(self, spans: DataFrame) -> DataFrame:
        return _merge_spans(spans, period_number("first_received", self.gap))


def stream_update_intake(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Ingest the change feed exactly once, validate it against the current schema and quarantine invalid messages."""
    return run_stream_job(
        UpdateIngestion(open_feature_table(spark, source), folder),
        source,
        "feature_updates",
    )


def stream_update_spikes(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Monitor hourly update volume per feature to detect bulk rewrites or imports in progress."""
    return run_stream_job(UpdateSpikeMonitor(spark, folder), source, "feature_updates")


def stream_source_silences(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Sessionize each source system's feed to detect outages that leave features stale."""
    return run_stream_job(
        SourceInactivityMonitor(spark, folder), source, "feature_updates"
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature_name", "hour").agg(
        *[F.sum(name).alias(name) for name in ("updates", "cleared")]
    )


def _merge_spans(spans: DataFrame, key: Column) -> DataFrame:
    """Merge activity spans into one row per source system and grouping key."""
    merged = spans.groupBy("source_system", key.alias("key")).agg(
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("updates").alias("updates"),
        F.sum("late_updates").alias("late_updates"),
    )
    return merged.drop("key")
