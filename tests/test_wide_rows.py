"""Test that wide feature table rows avoid expensive sorts in the scan stage and unnecessary shuffles."""

import re

import pytest
from pyspark.sql.functions import array, col

from driftgauge.catalog import JOBS
from driftgauge.operators import joins
from driftgauge.operators.tracing import pair_ids, single_rows
from driftgauge.plans.models import responses
from driftgauge.snapshots import VERSION, Snapshot
from driftgauge.sources.archive import Archive
from driftgauge.sources.tables import FolderTable
from tests import made_up
from tests.comparing import to_row_multiset

SNAPSHOT_SCAN = r"FileScan parquet \[table_version#\w+,customer_id#"
SORTED_SCAN = re.compile(
    rf"- Sort \[(?:(?!Exchange |Scan ).)*{SNAPSHOT_SCAN}", re.DOTALL
)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("response_rate_by_category", {}),
        ("drift_root_cause_slices", {}),
        ("snapshot_classifier_drift", {}),
        ("co_changing_features", {}),
        ("drift_decomposition", {}),
        ("snapshot_row_diff", {}),
        ("transition_share_projection", {"horizons": [1]}),
        ("transition_examples", {}),
    ],
)
def test_snapshot_scan_stage_has_no_sort(
    spark, odd_tables, monkeypatch, capsys, name, options
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    JOBS[name](spark, odd_tables, **options).explain()
    plans = capsys.readouterr().out
    assert re.search(SNAPSHOT_SCAN, plans)
    assert not SORTED_SCAN.search(plans)


def test_prefilters_unmatched_rows_when_contacts_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    made_up.write_weeks(
        tmp_path,
        "customer_id int, ind_tier string",
        [(customer_id, "a") for customer_id in range(5000)],
    )
    contacts = [
        (n, n, 1, made_up.at("01-07"), 0.5, n % 20 == 0) for n in range(0, 5000, 10)
    ]
    made_up.write_input(tmp_path, "campaign_contacts", contacts)
    shuffled_row_counts = []

    def spy_single_rows(df, *args):
        shuffled_row_counts.append(df.count())
        return single_rows(df, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(responses, "single_rows", spy_single_rows)
    rates_df = responses.response_rate_by_category(spark, tmp_path)
    assert to_row_multiset(rates_df, "contacts", "responses") == {(500, 250): 1}
    assert 500 <= sum(shuffled_row_counts) < 750


@pytest.mark.parametrize(("wanted_rows", "passing"), [(0, 0), (20_000, 30_000)])
def test_bloom_filter_passes_no_rows_when_empty_and_all_when_saturated(
    spark, monkeypatch, wanted_rows, passing
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    filter_keys = joins.measure_frame(spark.range(wanted_rows))
    assert (
        joins.bloom_prefilter(spark.range(30_000), filter_keys, {"id": "id"}).count()
        == passing
    )


def test_interleaved_versions_are_archived_without_a_sort(spark, tmp_path, monkeypatch):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id AS customer_id", f"id % 40 AS {VERSION}"
    )
    df.limit(0).write.partitionBy(VERSION).saveAsTable("like_an_archive")
    original_replace_partitions = FolderTable.replace_partitions
    original_conf = spark.conf.getAll
    plans = []

    def spy_replace_partitions(table, output_df):
        explain_df = output_df.sparkSession.sql(
            "EXPLAIN INSERT INTO like_an_archive TABLE {written}", written=output_df
        )
        plans.append(explain_df.first().plan)
        assert spark.conf.getAll == original_conf
        assert original_conf.items() <= output_df.sparkSession.conf.getAll.items()
        original_replace_partitions(table, output_df)

    monkeypatch.setattr(FolderTable, "replace_partitions", spy_replace_partitions)
    archive = Archive(spark, str(tmp_path))
    archive.store(
        df,
        {
            Snapshot(version, version): {"customer_id": "bigint"}
            for version in range(40)
        },
    )
    assert plans and all(
        "WriteFiles" in plan and "Sort [" not in plan for plan in plans
    )
    assert to_row_multiset(archive.open().rows(), *df.columns) == to_row_multiset(df)
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'archived_*'").isEmpty()


@pytest.mark.parametrize("max_rows_per_key", [2, 100])
def test_pair_ids_gives_same_result_with_and_without_hot_keys(
    spark, monkeypatch, max_rows_per_key
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", max_rows_per_key)
    row_counts = {
        f"{before} to {after}": (before, after)
        for before in (0, 1, 2, 5)
        for after in (0, 1, 2, 5)
    }
    rows = [
        (key, is_latest)
        for key, (before, after) in row_counts.items()
        for is_latest in [True] * after + [False] * before
    ]
    snapshots_df = spark.createDataFrame(
        [*rows, (None, True), (None, False)], "key string, on_latest boolean"
    )
    paired_df = pair_ids(
        snapshots_df, "key", array("key", col("on_latest").cast("string"))
    )
    assert sorted(
        paired_df.select(
            "id", "rows_previous", "rows_latest", "previous", "latest"
        ).collect()
    ) == [
        (
            key,
            before,
            after,
            [key, "false"] if before == 1 else None,
            [key, "true"] if after == 1 else None,
        )
        for key, (before, after) in row_counts.items()
        if before or after
    ]


def test_archive_supports_session_with_spark_core_configs(spark, tmp_path):
    # Reproduce the config that SparkSession.builder leaves when it reuses an existing session.
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, False)
    session.conf.set("spark.driver.memory", "3g")
    session.conf.unset(reject_core_confs_key)
    df = session.range(5).selectExpr("id AS customer_id", f"1L AS {VERSION}")
    archive = Archive(session, str(tmp_path))
    archive.store(df, {Snapshot(1, 1): {"customer_id": "bigint"}})
    assert to_row_multiset(archive.open().rows(), *df.columns) == to_row_multiset(df)
    assert session.conf.get(reject_core_confs_key) == "true"
