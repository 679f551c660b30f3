"""Tests for the tables published by the weekly run and the backfills, including after reruns and failures."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error

from driftgauge import (
    ColumnRules,
    MonitorError,
    Outputs,
    ResultStore,
    Settings,
    run_weekly,
)
from driftgauge.plans.monitoring.backfill import crosstab_backfill, drift_backfill
from driftgauge.plans.monitoring.drills import weekly_run_restart
from driftgauge.plans.monitoring.teams import drift_per_config
from driftgauge.sources.tables import FolderTable
from tests.comparing import to_row_multiset
from tests.made_up import write_weeks


@pytest.fixture(params=["folder", "catalog"])
def outputs(request, spark, tmp_path) -> Outputs:
    if request.param == "folder":
        return Outputs.under(str(tmp_path / "published"))
    database = f"published_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return Outputs.under(database)


@pytest.fixture
def three_weeks(tmp_path) -> str:
    weeks = [[(1, "a", 1), (2, tier, 2)] for tier in "bca"]
    return write_weeks(
        tmp_path / "source", "customer_id bigint, ind_tier string, hh_size int", *weeks
    )


@pytest.fixture
def drift_rows(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "variable string, latest_version bigint, category string"
    )


def stored_history(spark, outputs, *extra_columns):
    return to_row_multiset(
        ResultStore(spark, outputs).history.read(),
        "variable",
        "latest_version",
        "category",
        *extra_columns,
    )


def test_rerun_keeps_versions_and_timestamp_consistent_across_tables(
    spark, three_weeks, outputs
):
    run_weekly(spark, three_weeks, outputs)
    report = run_weekly(spark, three_weeks, outputs)
    store = ResultStore(spark, outputs)
    summary_df = store.summary.read()
    assert to_row_multiset(
        store.history.read(), *summary_df.columns
    ) == to_row_multiset(summary_df)
    for df, timestamp_column in [
        (summary_df, "run_timestamp"),
        (store.crosstab.read(), "created_at"),
    ]:
        metadata_df = df.select(
            "latest_version",
            "previous_version",
            col(timestamp_column) == lit(report.run_timestamp),
        )
        assert set(to_row_multiset(metadata_df)) == {(3, 2, True)}
    assert "version 3 (2025-01-20) with version 2 (2025-01-13): 2 drift columns" in str(
        report
    )


@pytest.mark.parametrize(
    "settings, status",
    [
        (Settings(previous_rn=4), "no_snapshot"),
        (Settings(rules=ColumnRules(prefixes=("none_",))), "no_columns"),
        (Settings(id_column="person_id"), "no_id_column"),
        (Settings(min_cardinality=3), "no_categorical"),
    ],
)
def test_run_writes_nothing_when_validation_fails(
    spark, three_weeks, tmp_path, settings, status
):
    with pytest.raises(MonitorError) as exc_info:
        run_weekly(
            spark, three_weeks, Outputs.under(str(tmp_path / "published")), settings
        )
    assert exc_info.value.status == status
    assert not (tmp_path / "published").exists()


def test_save_replaces_only_matching_variables_and_version(spark, outputs, drift_rows):
    ResultStore(spark, outputs).save_drift(
        drift_rows(("01", 1, "old"), ("01", 2, "old"), ("b", 2, ""))
    )
    ResultStore(spark, outputs).save_drift(drift_rows(("01", 2, "new")))
    ResultStore(spark, outputs).save_history(drift_rows())
    assert stored_history(spark, outputs) == {
        ("01", 1, "old"): 1,
        ("01", 2, "new"): 1,
        ("b", 2, ""): 1,
    }
    assert ResultStore(spark, outputs).summary.read().count() == 1


def test_save_merges_history_schema_and_overwrites_summary_schema(
    spark, outputs, drift_rows
):
    ResultStore(spark, outputs).save_drift(
        drift_rows(("a", 1, "x"), ("a", 2, "x")).withColumn("lost", lit(1))
    )
    ResultStore(spark, outputs).save_drift(
        drift_rows(("b", 2, "y")).select(lit(2).alias("gained"), "*")
    )
    assert set(stored_history(spark, outputs, "lost", "gained")) == {
        ("a", 1, "x", 1, None),
        ("a", 2, "x", 1, None),
        ("b", 2, "y", None, 2),
    }
    assert "lost" not in ResultStore(spark, outputs).summary.read().columns


def test_failed_partition_overwrite_preserves_existing_data(spark, outputs, drift_rows):
    store = ResultStore(spark, outputs)
    store.save_drift(drift_rows(("a", 1, "x"), ("a", 2, "x")))
    failing_df = drift_rows(("a", 2, "y")).withColumn(
        "category", raise_error("variable").cast("string")
    )
    with pytest.raises(PySparkException):
        store.history.replace_partitions(failing_df)
    assert stored_history(spark, outputs) == {("a", 1, "x"): 1, ("a", 2, "x"): 1}


def test_save_rejects_history_table_not_partitioned_by_version(
    spark, outputs, drift_rows
):
    ResultStore(spark, outputs).save_summary(drift_rows(("a", 1, "x")))
    swapped_outputs = Outputs(
        outputs.drift_history, outputs.drift_summary, outputs.crosstab
    )
    with pytest.raises(ValueError, match="not partitioned by latest_version"):
        ResultStore(spark, swapped_outputs).save_history(drift_rows(("a", 2, "y")))
    assert stored_history(spark, swapped_outputs) == {("a", 1, "x"): 1}


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="left as it is"):
        FolderTable(spark, str(tmp_path / target)).overwrite(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_restart_updates_all_tables_to_latest_week(spark, three_weeks, tmp_path):
    outputs = Outputs.under(str(tmp_path / "published"), file_format="orc")
    history_df = weekly_run_restart(spark, three_weeks, outputs=outputs)
    assert to_row_multiset(history_df) == to_row_multiset(
        drift_backfill(spark, three_weeks)
    )
    store = ResultStore(spark, outputs)
    for table in (store.summary, store.crosstab):
        assert set(
            to_row_multiset(table.read(), "latest_version", "previous_version")
        ) == {(3, 2)}
    assert (tmp_path / "published" / "crosstab" / "variable=ind_tier").is_dir()


@pytest.mark.parametrize("backfill", [drift_backfill, crosstab_backfill])
def test_backfill_is_idempotent(spark, three_weeks, outputs, backfill):
    first_run_df = backfill(spark, three_weeks, outputs=outputs)
    expected = to_row_multiset(first_run_df)
    assert (
        to_row_multiset(
            backfill(spark, three_weeks, outputs=outputs), *first_run_df.columns
        )
        == expected
    )


def test_incremental_drift_backfill_adds_only_missing_weeks(
    spark, three_weeks, outputs, drift_rows
):
    ResultStore(spark, outputs).save_history(drift_rows(("ind_tier", 2, "untouched")))
    history_df = drift_backfill(
        spark, three_weeks, outputs=outputs, only_missing=True
    ).filter("variable = 'ind_tier'")
    assert set(to_row_multiset(history_df, "latest_version", "category")) == {
        (2, "untouched"),
        (3, "a"),
        (3, "c"),
    }


def test_logs_skipped_columns_and_configs_without_results(spark, odd_tables, caplog):
    drift_per_config(spark, odd_tables)
    assert "Config 1 skips columns that a snapshot lacks: ind_app_user" in caplog.text
    assert [
        message.split()[1] for message in caplog.messages if "yields nothing" in message
    ] == ["6", "7", "8"]


def test_incremental_crosstab_backfill_adds_only_missing_weeks(
    spark, three_weeks, outputs, drift_rows
):
    ResultStore(spark, outputs).save_crosstab_history(drift_rows(("untouched", 2, "")))
    history_df = crosstab_backfill(
        spark, three_weeks, outputs=outputs, only_missing=True
    )
    assert set(to_row_multiset(history_df, "latest_version", "variable")) == {
        (2, "untouched"),
        (3, "ind_tier"),
        (3, "hh_size"),
    }


@pytest.mark.parametrize("name", ["summary", "crosstab"])
def test_overwrite_is_atomic(spark, outputs, drift_rows, name):
    def get_table():
        return getattr(ResultStore(spark, outputs), name)

    failing_df = drift_rows(("a", 2, "y"), ("b", 2, "y"))
    failing_df = failing_df.withColumn(
        "category", expr("if(variable = 'a', 'y', raise_error('made up for the test'))")
    )
    get_table().overwrite(drift_rows(("a", 1, "x"), ("b %/=", 1, "x")))
    with pytest.raises(PySparkException):
        get_table().overwrite(failing_df)
    assert to_row_multiset(get_table().read(), "variable", "latest_version") == {
        ("a", 1): 1,
        ("b %/=", 1): 1,
    }

    get_table().overwrite(
        get_table()
        .read()
        .filter("variable = 'a'")
        .select("variable", lit(2).alias("new"))
    )
    assert to_row_multiset(get_table().read(), *sorted(get_table().read().columns)) == {
        (2, "a"): 1
    }
    get_table().overwrite(drift_rows())
    assert get_table().read().select("category").isEmpty()


def test_clear_partition_removes_only_target_partition(spark, outputs, drift_rows):
    ResultStore(spark, outputs).save_history(drift_rows(("a", 1, "x"), ("a", 2, "x")))
    ResultStore(spark, outputs).history.clear_partition(1)
    assert stored_history(spark, outputs) == {("a", 2, "x"): 1}


def test_concurrent_saves_in_shared_session_preserve_each_history(spark, drift_rows):
    def save_weeks(team: int) -> int:
        store = ResultStore(
            spark, Outputs("unused", f"history_of_team_{team}", "unused")
        )
        for version in range(3):
            store.save_history(drift_rows(("a", version, "x")))
        return store.history.read().count()

    with ThreadPoolExecutor() as pool:
        assert list(pool.map(save_weeks, range(4))) == [3] * 4
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )
