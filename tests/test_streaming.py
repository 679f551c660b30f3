"""Test that streaming monitors publish after each micro-batch and recover from a mid-batch crash."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from driftgauge import Inputs, open_feature_table
from driftgauge.sources.inputs import SCHEMAS, read_input
from driftgauge.streaming.intake import (
    SourceInactivityMonitor,
    UpdateIngestion,
    UpdateSpikeMonitor,
    stream_update_spikes,
)
from driftgauge.streaming.jobs import StreamJob, read_file_stream
from driftgauge.streaming.live import LiveDrift, ValueTransitions
from driftgauge.streaming.snapshots import (
    KEY_FEATURES,
    CrosstabStream,
    DriftHistoryStream,
    stream_crosstab,
    stream_drift_history,
)
from driftgauge.streaming.state import KeyedState
from tests.comparing import assert_same_rows, run_sql_definition, to_row_multiset
from tests.made_up import at, write_input, write_rows, write_weeks

# Maps each SQL definition to its streaming source table and a job factory that takes a feature table and a folder.
MONITORS = {
    "stream_drift_history": (
        "feature_snapshots",
        lambda table, folder: DriftHistoryStream(table, folder=folder),
    ),
    "stream_crosstab": (
        "feature_snapshots",
        lambda table, folder: CrosstabStream(table, folder=folder),
    ),
    "stream_live_drift": (
        "feature_updates",
        lambda table, folder: LiveDrift(table, folder=folder),
    ),
    "stream_update_intake": ("feature_updates", UpdateIngestion),
    "stream_update_spikes": (
        "feature_updates",
        lambda table, folder: UpdateSpikeMonitor(table.spark, folder),
    ),
    "stream_source_silences": (
        "feature_updates",
        lambda table, folder: SourceInactivityMonitor(table.spark, folder),
    ),
    "stream_value_transitions": (
        "feature_updates",
        lambda table, folder: ValueTransitions(table.spark, folder),
    ),
}


def link_tables(source: str, folder: Path, but: str) -> None:
    for path in Path(source).iterdir():
        if path.stem != but:
            (folder / path.name).symlink_to(path)


def inject_crash_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("A crash made up for the test.")

    job.apply = apply_then_fail
    return job


def deliver_in_halves(spark, source: str, name: str, folder: Path) -> None:
    """Stream the input in two halves, crashing on each, and check the cumulative result after each restart."""
    source_table, make_job = MONITORS[name]
    rows = pq.read_table(f"{source}/{source_table}.parquet")
    table = open_feature_table(spark, source)
    (folder / "inbox").mkdir()
    link_tables(source, folder, but=source_table)
    stream_df = read_file_stream(
        spark, str(folder / "inbox"), read_input(spark, source, source_table).schema
    )
    for start, end in [(0, len(rows) // 2), (len(rows) // 2, len(rows))]:
        pq.write_table(rows[start:end], folder / "inbox" / f"{start}.parquet")
        pq.write_table(rows[:end], folder / f"{source_table}.parquet")
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            inject_crash_before_commit(make_job(table, str(folder / "job"))).catch_up(
                stream_df
            )
        make_job(table, str(folder / "job")).catch_up(stream_df)

        expected = run_sql_definition(str(folder), name)
        published_df = make_job(table, str(folder / "job")).result()
        assert_same_rows(published_df.select(expected.column_names).toArrow(), expected)


@pytest.fixture(scope="module")
def trials(spark, odd_tables, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        folders = {name: tmp_path_factory.mktemp(name) for name in MONITORS}
        yield {
            name: pool.submit(deliver_in_halves, spark, odd_tables, name, folders[name])
            for name in MONITORS
        }


@pytest.mark.parametrize(
    "job, label",
    [(stream_drift_history, "category"), (stream_crosstab, "latest_value")],
    ids=["drift", "crosstab"],
)
def test_scheduled_runs_ingest_new_weeks_when_rows_arrive_before_commit(
    spark, tmp_path, job, label
):
    schema = ", ".join(
        ["customer_id bigint", *[f"{name} string" for name in KEY_FEATURES]]
    )
    for version, value in enumerate("abc", start=1):
        row = version, 1, *[value] * len(KEY_FEATURES)
        write_rows(
            tmp_path / "landed" / f"{version}.parquet",
            f"table_version bigint, {schema}",
            [row],
        )
    for committed_weeks in (2, 3, 3):
        inputs = Inputs.of(
            write_weeks(tmp_path / "log", schema, *[[]] * committed_weeks)
        )
        result_df = job(
            spark,
            replace(inputs, feature_snapshots=str(tmp_path / "landed")),
            folder=str(tmp_path / "job"),
        )
        assert result_df.filter(result_df[label] == "c").count() == (
            len(KEY_FEATURES) if committed_weeks == 3 else 0
        )


def test_supports_catalog_table_as_streaming_source(spark, tmp_path):
    noon = at("01-07 12:00")
    for update_id, expected_count in [(1, 1), (1, 1), (2, 2)]:
        update_row = update_id, 1, noon, noon, "crm", "set", "ind_tier", "a"
        spark.createDataFrame(
            [update_row], SCHEMAS["feature_updates"]
        ).write.saveAsTable("feed", mode="append")
        hourly_df = stream_update_spikes(
            spark, Inputs(feature_updates="feed"), folder=str(tmp_path)
        )
        assert to_row_multiset(hourly_df, "updates") == {(expected_count,): 1}


def test_history_drops_superseded_monday_snapshot(spark, tmp_path):
    commit_times = ["01-06", "01-13 05:00", "01-13 09:00"]
    schema = "ind_tier string"
    inputs = replace(
        Inputs.of(write_weeks(tmp_path, schema, [], [], [])),
        feature_snapshots=str(tmp_path / "landed"),
    )
    for version, value in enumerate(["a", "BAD", "a"], start=1):
        write_rows(
            tmp_path / "landed" / f"{version}.parquet",
            f"table_version bigint, {schema}",
            [(version, value)],
        )
        write_input(
            tmp_path,
            "table_commits",
            [
                (n, at(ts), "WRITE", None)
                for n, ts in enumerate(commit_times[:version], 1)
            ],
        )
        history_df = stream_drift_history(spark, inputs, folder=str(tmp_path / "job"))
    assert to_row_multiset(history_df, "latest_version", "category", "pct_diff") == {
        (3, "a", 0.0): 1
    }


def test_state_read_by_small_batch_does_not_grow_with_batch_count(spark, tmp_path):
    state = KeyedState(
        spark,
        str(tmp_path),
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("seen").alias("seen")),
    )
    state.add(0, spark.range(800).selectExpr("id", "1L AS seen"))
    read_stats = {}
    for batch_id in range(1, 31):
        before_df, after_df = state.add(
            batch_id, spark.range(1).selectExpr(f"{batch_id % 3}L AS id", "1L AS seen")
        )
        if batch_id in (3, 30):
            read_stats[batch_id] = len(before_df.inputFiles()), before_df.count()
    assert read_stats[3] == read_stats[30] and read_stats[30][1] < 200
    assert after_df.filter("id = 0").collect() == [(0, 11)]
