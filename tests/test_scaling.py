"""Scalability tests: physical plans, data skew, and fallbacks for tables too large to broadcast."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from driftgauge import (
    Inputs,
    ResultStore,
    compare_distributions,
    compare_transitions,
    open_feature_table,
)
from driftgauge.catalog import JOBS
from driftgauge.operators import joins, permutation
from driftgauge.operators.cardinality import estimated_distinct_counts
from driftgauge.operators.permutation import simulate_null_shifts
from driftgauge.operators.ranks import Distribution, quantile_rank
from driftgauge.plans.monitoring.weekly import WeeklyRun
from driftgauge.sources import metadata
from driftgauge.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationStateStore,
    scratch_folder,
)
from tests.comparing import to_row_multiset


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large data by disabling broadcasts and partition coalescing and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 20)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 2)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("width", [3, 60])
def test_drift_scans_each_snapshot_once_regardless_of_column_count(
    spark, capsys, width
):
    features = [
        (col("id") % (index + 2)).alias(f"ind_{index}") for index in range(width)
    ]
    latest_df = spark.range(50).select(features)
    previous_df = spark.range(40).select(features)
    plan = get_executed_plan(compare_distributions(latest_df, previous_df), capsys)
    assert (plan.count("Range ("), plan.count("+- Exchange ")) == (2, 2)


def test_drift_pushes_down_version_filter_and_prunes_columns(spark, odd_tables, capsys):
    WeeklyRun(
        open_feature_table(spark, odd_tables), ResultStore(spark)
    ).drift().explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(table_version, [20,22])]" in plan
    assert not re.search("customer_id|interest_tags|ind_spend_value", plan)


def test_bucketed_table_avoids_shuffle_on_id(spark, odd_tables, capsys):
    df = spark.read.parquet(f"{odd_tables}/feature_snapshots.parquet").filter(
        "customer_id BETWEEN 3 AND 99"
    )
    df.write.partitionBy("table_version").bucketBy(2, "customer_id").saveAsTable(
        "bucketed"
    )
    default_inputs = Inputs.of(odd_tables)
    inputs = Inputs(
        "bucketed", default_inputs.table_commits, default_inputs.version_columns
    )
    crosstab_df = WeeklyRun(
        open_feature_table(spark, inputs), ResultStore(spark)
    ).crosstab()
    for result_df in (
        crosstab_df,
        JOBS["snapshot_row_diff"](spark, inputs),
        JOBS["value_flip_flops"](spark, inputs),
    ):
        plan = get_executed_plan(result_df, capsys)
        assert "Bucketed: true" in plan and "hashpartitioning(id" not in plan


def test_transitions_count_hot_ids_without_join_explosion(spark):
    group_size = 200_000
    snapshot_df = spark.range(3 * group_size).selectExpr(
        "array(null, -1, id)[int(id % 3)] AS customer_id", "id % 2"
    )
    transitions_df = compare_transitions(snapshot_df, snapshot_df).filter(
        "previous_value = '0'"
    )
    assert dict(transitions_df.select("latest_value", "count").collect()) == {
        "0": (group_size // 2) ** 2 + group_size // 2,
        "1": (group_size // 2) ** 2,
        None: group_size // 2,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_avoids_partition_skew(spark, as_if_large, how):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "array(null, 0, id)[int(id % 3)] AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(
        skewed_df, joins.measure_frame(lookup_df), ["key"], how
    )
    assert to_row_multiset(joined_df) == to_row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(to_row_multiset(joined_df.select(spark_partition_id())).values()) < 1000


def test_quantiles_are_exact_across_blocks(spark, as_if_large):
    values_df = spark.range(3000).selectExpr(
        "nullif(id % 3 = 0, true) AS kind", "greatest(id * 37 % 1001, 300) AS value"
    )
    distribution = Distribution.of(values_df, ["kind"])
    assert distribution.counts.select("block").distinct().count() >= 8
    quantiles_df = distribution.values_at(
        lambda total: [quantile_rank(total, decile, 10) for decile in (1, 5, 10)]
    )
    sorted_values = {
        kind: sorted(
            value for row_kind, value in values_df.collect() if row_kind == kind
        )
        for kind in (None, False)
    }
    assert dict(quantiles_df.collect()) == {
        kind: [values[len(values) * decile // 10 - 1] for decile in (1, 5, 10)]
        for kind, values in sorted_values.items()
    }


def test_permutation_trials_do_not_depend_on_task_partitioning(spark, monkeypatch):
    transitions_df = spark.range(300).selectExpr(
        "string(id % 2) AS variable",
        "if(id % 3 = 0, 'hub', string(id % 40)) AS previous_value",
        "string(id + 40) AS latest_value",
        "id % 4 + 1 AS customers",
    )
    single_task_result = to_row_multiset(
        simulate_null_shifts(transitions_df, trials=20)
    )
    monkeypatch.setattr(permutation, "ROUTES_PER_TASK", 20)
    assert (
        to_row_multiset(simulate_null_shifts(transitions_df, trials=20))
        == single_task_result
    )


def test_oversized_metadata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 10)
    assert len(metadata.collect_metadata(spark.range(10))) == 10
    with pytest.raises(ValueError, match="more than 10 rows"):
        metadata.collect_metadata(spark.range(11))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = scratch_folder(spark, "trial")
    second_path = scratch_folder(spark, "trial")
    assert first_path.startswith(checkpoint_dir) and first_path != second_path


def test_households_are_shuffled_once(spark, odd_tables, capsys):
    plan = get_executed_plan(JOBS["drift_by_household"](spark, odd_tables), capsys)
    assert plan.count("+- Exchange hashpartitioning(household") == 1


def test_cardinality_sketches_for_wide_table_group_only_by_side(spark, capsys):
    wide_df = spark.range(600).selectExpr(
        "id < 300 AS side", *[f"id % {size} AS of_{size}" for size in range(1, 301)]
    )
    estimates_df = estimated_distinct_counts(wide_df, wide_df.columns[1:], "side")
    assert set(
        re.findall(
            r"ObjectHashAggregate\(keys=\[(\w+)#\d+\]",
            get_executed_plan(estimates_df, capsys),
        )
    ) == {"side"}
    assert all(row.variable == f"of_{row.distinct}" for row in estimates_df.collect())


def test_iteration_state_store_deletes_previous_iteration_files(spark):
    state_store = IterationStateStore(spark)
    first_df = state_store.keep(spark.range(3))
    previous_files = first_df.inputFiles()
    assert state_store.keep(first_df.union(first_df)).count() == 6
    assert not any(Path(urlparse(uri).path).exists() for uri in previous_files)
