"""Base class and helpers for starting, resuming and replaying streaming monitors."""

import math
from abc import ABC, abstractmethod
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from driftgauge.sources.inputs import Inputs, Source, read_input
from driftgauge.sources.scratch import scratch_folder
from driftgauge.sources.tables import is_path

REPLAY_BATCHES = 3

_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming monitor that stores its checkpoint, state and results in one folder on shared storage.

    A job recreated with the same folder resumes from its checkpoint. Spark retries interrupted batches,
    so ``apply`` must be idempotent. If no folder is given, the job starts with empty state in a scratch folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_throwaway = folder is None
        self.folder = folder or scratch_folder(spark, "stream")

    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Must be idempotent."""
        return df

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the filtered stream before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last processed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given ``DataStreamWriter.trigger`` options, defaulting to ``availableNow``."""
        return (
            self.prepare(self.relevant(stream))
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files from a folder. Overrides ``maxFileAge``, whose default skips files over a week old."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(folder)
    )


def run_stream_job(job: StreamJob, source: Source, table: str) -> DataFrame:
    """Stream an input table through a job and return the job's result.

    A job with a persistent folder incrementally processes the files added to the table since its
    last run. A temporary job starts with empty state and replays the whole table.
    """
    location = Inputs.of(source).location(table)
    df = read_input(job.spark, source, table)
    if job.is_throwaway:
        _replay(job, location, df)
    elif is_path(location):
        job.catch_up(read_file_stream(job.spark, location, df.schema))
    else:
        job.catch_up(
            job.spark.readStream.option("maxFileAge", _MAX_FILE_AGE).table(location)
        )
    return job.result()


def _replay(job: StreamJob, location: str, df: DataFrame) -> None:
    """Replay a table in several batches, stopping the job after the first file and resuming it for the rest.

    A path-based table with enough files is read in place; other tables are first staged as multiple files.
    """
    spark = job.spark
    if not is_path(location) or len(df.inputFiles()) < REPLAY_BATCHES:
        df = job.relevant(df)
        location = f"{job.folder}/inbox"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / REPLAY_BATCHES)
        ).parquet(location)

    files = spark.read.schema(df.schema).parquet(location).inputFiles()
    files_per_batch = max(1, math.ceil((len(files) - 1) / (REPLAY_BATCHES - 1)))
    job.catch_up(
        read_file_stream(
            spark, location, df.schema, pathGlobFilter=PurePosixPath(min(files)).name
        )
    )
    job.catch_up(
        read_file_stream(spark, location, df.schema, maxFilesPerTrigger=files_per_batch)
    )
