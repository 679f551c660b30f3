"""Test version selection, loading, archiving and incremental updates of the feature table."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from driftgauge import ColumnRules, Inputs, ResultStore, Settings, open_feature_table
from driftgauge.catalog import JOBS
from driftgauge.errors import MissingSnapshotError
from driftgauge.operators.merge import apply_updates
from driftgauge.plans.monitoring.weekly import WeeklyRun, drift_summary
from driftgauge.plans.transitions import customers
from driftgauge.plans.transitions.customers import value_spells
from driftgauge.plans.versions import storage
from driftgauge.plans.versions.storage import snapshot_load, update_merge_snapshot
from driftgauge.sources import metadata
from driftgauge.sources.feature_table import TimeTravelTable
from driftgauge.sources.inputs import SCHEMAS
from tests import made_up
from tests.comparing import assert_same_rows, run_sql_definition, to_row_multiset
from tests.made_up import at


@pytest.fixture(scope="module")
def archive(spark, odd_tables, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    snapshot_load(spark, odd_tables, archive=archive_dir)
    return archive_dir


def test_weekly_snapshot_is_last_commit_on_monday_utc(spark, odd_tables):
    table = open_feature_table(spark, odd_tables)
    assert [week.version for week in table.weeks] == [10, 11, 15, 17, 18, 19, 20, 22]
    assert (table.week(1).day, table.current.version) == (date(2025, 3, 17), 23)


def test_archive_preserves_version_schemas_and_rejects_missing_versions(spark, archive):
    table = open_feature_table(spark, archive)
    assert set(table.load(table.current).columns) ^ set(
        table.load(table.week(2)).columns
    ) == {
        "hh_landline",
        "ind_app_user",
    }
    assert table.load(table.version(made_up.EMPTY_WEEK)).isEmpty()
    for lookup, missing_key in [(table.version, 13), (table.week, 9), (table.week, 0)]:
        with pytest.raises(MissingSnapshotError):
            lookup(missing_key)


def test_repeated_update_merge_adds_only_one_version(spark, odd_tables, tmp_path):
    snapshot_load(spark, odd_tables, archive=str(tmp_path))
    files_before = set(tmp_path.glob("feature_snapshots.parquet/*/*.parquet"))
    for _ in range(2):
        merged_df = update_merge_snapshot(spark, odd_tables, archive=str(tmp_path))
        assert_same_rows(
            merged_df.toArrow(), run_sql_definition(odd_tables, "update_merge_snapshot")
        )
    table = open_feature_table(spark, tmp_path)
    assert [commit.version for commit in table.commits] == [
        *made_up.COMMITS,
        made_up.CURRENT + 1,
    ]
    assert table.column_types(table.current) == table.column_types(
        table.version(made_up.CURRENT)
    )
    assert files_before < set(tmp_path.glob("feature_snapshots.parquet/*/*.parquet"))


def test_updates_are_applied_in_order_and_idempotently(spark):
    snapshot_df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4), (None, "a", 5)],
        ["id", "x", "y"],
    )
    events = [
        (1, "set", "c"),
        (2, "delete", None),
        (2, "set", "d"),
        (3, "set", "e"),
        (3, "delete", None),
        (4, "set", None),
    ]
    event_time = at("01-07 12:00")
    updates_df = spark.createDataFrame(
        [
            (n, customer_id, event_time, event_time, "crm", op, "x", value)
            for n, (customer_id, op, value) in enumerate(events)
        ],
        SCHEMAS["feature_updates"],
    )
    merged_df = apply_updates(snapshot_df, updates_df, "id", ["x"])
    assert to_row_multiset(merged_df) == {
        (1, "c", 1): 1,
        (1, "c", 2): 1,
        (2, "d", None): 1,
        (4, None, None): 1,
        (None, "a", 5): 1,
    }
    assert to_row_multiset(
        apply_updates(merged_df, updates_df, "id", ["x"])
    ) == to_row_multiset(merged_df)


def test_value_history_updates_incrementally_without_old_snapshots(
    spark, odd_tables, tmp_path
):
    for first, last in [(10, 15), (15, 15), (15, 19), (19, 23)]:
        retained_commits = [
            (version, ts, "WRITE", None)
            for version, ts in made_up.COMMITS.items()
            if first <= version <= last
        ]
        made_up.write_input(tmp_path, "table_commits", retained_commits)
        inputs = replace(
            Inputs.of(odd_tables), table_commits=str(tmp_path / "table_commits.parquet")
        )
        settings = Settings(
            rules=ColumnRules(exclude_columns=("hh_landline", "hh_broadband"))
        )
        spells_df = value_spells(
            spark, inputs, settings, spells_table=str(tmp_path / "spells")
        )
    assert_same_rows(
        spells_df.toArrow(), run_sql_definition(odd_tables, "value_spells")
    )


def test_since_filters_out_older_versions(spark, odd_tables):
    table = open_feature_table(
        spark, replace(Inputs.of(odd_tables), since=date(2025, 3, 17))
    )
    assert [week.version for week in table.weeks] == [22]
    assert set(to_row_multiset(table.rows(), "table_version")) == {(22,), (23,)}


def test_value_counts_are_stored_on_demand_and_reused_without_source_rows(
    spark, odd_tables, tmp_path
):
    inputs = replace(Inputs.of(odd_tables), value_counts=str(tmp_path / "counts"))
    empty_snapshots = Inputs.of(
        made_up.write_edge_case_tables(tmp_path, empty_versions=made_up.COMMITS)
    ).feature_snapshots
    for source, job_names in [
        (inputs, ["drift_summary", "category_lifecycle", "drift_backfill"]),
        (replace(inputs, feature_snapshots=empty_snapshots), ["drift_backfill"]),
    ]:
        for name in job_names:
            assert_same_rows(
                JOBS[name](spark, source).toArrow(),
                run_sql_definition(odd_tables, name),
            )


def test_schemas_are_merged_across_version_partitions(spark, tmp_path):
    made_up.write_rows(
        tmp_path / "table_version=1" / "rows.parquet", "hh_old string", [("a",)]
    )
    made_up.write_rows(
        tmp_path / "table_version=2" / "rows.parquet", "hh_new string", [("b",)]
    )
    snapshots_df = open_feature_table(spark, Inputs(str(tmp_path))).rows()
    assert to_row_multiset(snapshots_df, "table_version", "hh_old", "hh_new") == {
        (1, "a", None): 1,
        (2, None, "b"): 1,
    }


def test_inputs_can_be_catalog_tables(spark, odd_tables):
    spark.sql("CREATE DATABASE inputs")
    for name in ("feature_snapshots", "table_commits", "version_columns"):
        spark.catalog.createTable(f"inputs.{name}", f"{odd_tables}/{name}.parquet")
    assert_same_rows(
        drift_summary(spark, "inputs").toArrow(),
        run_sql_definition(odd_tables, "drift_summary"),
    )


def test_time_travel_table_supports_schema_evolution(spark):
    versions = {
        4: spark.createDataFrame(
            [(1, 1, "x"), (2, 2, "y")], "customer_id int, hh_cars int, hh_gone string"
        ),
        7: spark.createDataFrame(
            [(1, 1.0, "x"), (2, 2.0, "y")],
            "customer_id bigint, hh_cars double, hh_new string",
        ),
    }

    class StubTimeTravelTable(TimeTravelTable):
        """Stub the history and time travel calls that plain Parquet does not support."""

        def history(self):
            commits = [(7, at("01-13 05:00"), "WRITE"), (4, at("01-06 05:00"), "WRITE")]
            return spark.createDataFrame(commits, ["version", "timestamp", "operation"])

        def as_of(self, version):
            return versions[version]

    store = ResultStore(spark)
    report = WeeklyRun(
        StubTimeTravelTable(spark, Inputs("features", time_travel=True)), store
    ).publish_all()
    assert (report.latest_version, report.drift_columns, report.skipped_columns) == (
        7,
        ("hh_cars",),
        ("hh_new",),
    )
    assert set(
        to_row_multiset(store.crosstab.read(), "previous_value", "latest_value")
    ) == {("1", "1.0"), ("2", "2.0")}


def test_unused_partitions_are_pruned(spark, tmp_path):
    made_up.write_weeks(tmp_path, "ind_tier string", [], [], [])
    partitions_dir = tmp_path / "partitions"
    for version in (1, 2, 3):
        made_up.write_rows(
            partitions_dir / f"table_version={version}" / "rows.parquet",
            "ind_tier string",
            [("a",)],
        )
    (partitions_dir / "table_version=1" / "rows.parquet").write_text(
        "A corrupt file, made up for the test."
    )
    assert (
        drift_summary(
            spark, replace(Inputs.of(tmp_path), feature_snapshots=str(partitions_dir))
        ).count()
        == 1
    )


def test_weekly_run_collects_column_metadata_only_for_compared_versions(
    spark, tmp_path, monkeypatch
):
    schema_ddl = ", ".join(f"ind_{i} int" for i in range(5))
    made_up.write_weeks(tmp_path, schema_ddl, *[[range(5)]] * 12)
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 15)
    assert drift_summary(spark, tmp_path).count() == 5


def test_repeated_archiving_does_not_rewrite_files(spark, odd_tables, archive):
    files_before = set(Path(archive).rglob("*"))
    loaded_df = snapshot_load(spark, odd_tables, archive=archive)
    assert_same_rows(
        loaded_df.toArrow(), run_sql_definition(odd_tables, "snapshot_load")
    )
    assert set(Path(archive).rglob("*")) == files_before


@pytest.mark.parametrize("real_rows", [[(1, 1, "b", "N")], []])
def test_source_commit_overwrites_preview_version(
    spark, tmp_path, monkeypatch, real_rows
):
    source = tmp_path / "source"
    archive = str(tmp_path / "archive")
    base_ddl = "customer_id bigint, household_id bigint"
    made_up.write_weeks(source, f"{base_ddl}, ind_tier string", [(1, 1, "a")])
    made_up.write_input(source, "feature_updates", [])
    monkeypatch.setattr(
        storage,
        "time",
        SimpleNamespace(time_ns=lambda: int(at("01-20").timestamp()) * 10**9),
    )
    update_merge_snapshot(spark, source, features=["ind_tier"], archive=archive)
    assert open_feature_table(spark, archive).weeks == []

    made_up.write_weeks(
        source,
        f"{base_ddl}, ind_tier string, ind_new string",
        [(1, 1, "a", None)],
        real_rows,
    )
    loaded_df = snapshot_load(spark, source, Settings(previous_rn=1), archive)
    assert loaded_df.collect() == [(2, *row) for row in real_rows]
    assert (
        open_feature_table(spark, archive).weeks
        == open_feature_table(spark, source).weeks
    )


def spells_until(spark, data_dir: Path, last_version: int, **options):
    """Return value spells with the commit log truncated at ``last_version``. Versions 3 to 5 are loads on the same Monday."""
    commit_times = [
        "01-06",
        "01-13",
        "01-20 05:00",
        "01-20 06:00",
        "01-20 07:00",
        "01-27",
        "02-03",
        "02-10",
        "02-17",
    ]
    snapshot_values = [
        ["a", "x"],
        ["a", "y"],
        ["BAD", "y"],
        [],
        ["a", None],
        ["a", None],
        [],
        [],
        ["a"],
    ]
    made_up.write_weeks(
        data_dir,
        "customer_id bigint, ind_tier string",
        *map(enumerate, snapshot_values),
    )
    commits = [
        (version, at(ts), "WRITE", None)
        for version, ts in enumerate(commit_times, start=1)
    ]
    made_up.write_input(data_dir, "table_commits", commits[:last_version])
    return to_row_multiset(value_spells(spark, data_dir, **options))


@pytest.mark.parametrize("in_catalog", [False, True])
def test_incremental_value_history_matches_full_recompute_after_monday_reload(
    spark, tmp_path, in_catalog
):
    spells_table = "redone_spells" if in_catalog else str(tmp_path / "spells")
    closed_spell_files = set()
    for last_version in (3, 4, 5, 6, 8, 9):
        incremental_spells = spells_until(
            spark, tmp_path, last_version, spells_table=spells_table
        )
        assert incremental_spells == spells_until(spark, tmp_path, last_version)
        assert closed_spell_files <= (
            closed_spell_files := set(tmp_path.glob("spells/ended=2*/*"))
        )


def test_failed_incremental_update_preserves_value_history(
    spark, tmp_path, monkeypatch
):
    spells_table = str(tmp_path / "spells")
    spells_before = spells_until(spark, tmp_path, 2, spells_table=spells_table)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        error_expr = raise_error("made up for the test").cast("string")
        patch.setattr(
            customers,
            "materialize",
            lambda df: df.withColumn("feature_value", error_expr),
        )
        spells_until(spark, tmp_path, 6, spells_table=spells_table)
    assert spells_until(spark, tmp_path, 2, spells_table=spells_table) == spells_before
