"""Test drift cause verdicts on injected causes and backtest their accuracy on analyst-labelled alerts."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftgauge import Inputs
from driftgauge.plans.transitions.verdicts import (
    FAULT,
    SHIFT,
    drift_cause_backtest,
    drift_cause_verdict,
)
from tests.comparing import roc_auc, to_row_multiset
from tests.made_up import write_input, write_weeks


def collect_verdicts(
    spark, data_dir, *weeks, schema_ddl: str = "customer_id int, ind_tier string"
) -> set[tuple]:
    write_input(data_dir, "feature_updates", [])
    rows = drift_cause_verdict(
        spark, write_weeks(data_dir, schema_ddl, *weeks)
    ).collect()
    return {
        ((row.latest_week - date(2025, 1, 6)).days // 7, row.verdict, row.cause)
        for row in rows
    }


def test_cohort_entry_and_exit_are_classified_as_shifts(spark, tmp_path):
    base_rows = [(customer_id, "shop") for customer_id in range(200)]
    with_cohort = base_rows + [
        (customer_id, "partner") for customer_id in range(200, 230)
    ]
    verdicts = collect_verdicts(spark, tmp_path, base_rows, with_cohort, base_rows)
    assert verdicts == {
        (1, SHIFT, "customer_turnover"),
        (2, SHIFT, "customer_turnover"),
    }


def test_partial_load_and_recovery_are_classified_as_faults(spark, tmp_path):
    full_load = [(customer_id, "ab"[customer_id // 100]) for customer_id in range(200)]
    assert collect_verdicts(spark, tmp_path, full_load, full_load[:120], full_load) == {
        (1, FAULT, "broken_load"),
        (2, FAULT, "recovery"),
    }


def test_repeated_null_fills_and_reversals_are_classified_as_faults(spark, tmp_path):
    with_nulls, filled = (
        [
            (customer_id, value if customer_id < 50 else "a")
            for customer_id in range(200)
        ]
        for value in (None, "a")
    )
    verdicts = collect_verdicts(spark, tmp_path, with_nulls, filled, with_nulls, filled)
    assert verdicts == {
        (1, FAULT, "values_filled"),
        (2, FAULT, "recovery"),
        (3, FAULT, "recovery"),
    }


def test_transition_rate_within_twice_baseline_is_classified_as_shift(spark, tmp_path):
    weeks = [
        [(customer_id, "ab"[customer_id < cutoff]) for customer_id in range(100)]
        for cutoff in (20, 24, 28, 36, 45)
    ]
    assert collect_verdicts(spark, tmp_path, *weeks) == {
        (3, SHIFT, "usual_movement"),
        (4, FAULT, "reclassified"),
    }


def test_verdicts_use_past_alerts_as_training_data(spark, sample_tables, tmp_path):
    previous = [
        (customer_id, "ab"[customer_id % 2], "shop") for customer_id in range(400)
    ]
    with_cohort = previous + [
        (customer_id, "ab"[customer_id % 2], "partner")
        for customer_id in range(400, 480)
    ]
    with_nulls = [
        (customer_id, None if customer_id % 3 else tier, channel)
        for customer_id, tier, channel in with_cohort
    ]
    write_input(tmp_path, "feature_updates", [])
    data_dir = write_weeks(
        tmp_path,
        "customer_id int, ind_tier string, ind_via string",
        previous,
        with_cohort,
        with_nulls,
    )
    verdicts_df = drift_cause_verdict(
        spark,
        replace(Inputs.of(data_dir), past_alerts=Inputs.of(sample_tables).past_alerts),
    )
    verdicts = {
        (row.variable, row.verdict, row.p_fault >= 0.5) for row in verdicts_df.collect()
    }
    assert verdicts == {("ind_via", SHIFT, False), ("ind_tier", FAULT, True)}


@pytest.fixture(scope="module")
def past_alerts(sample_tables) -> pa.Table:
    return pq.read_table(Inputs.of(sample_tables).past_alerts)


def unannounced_share(alert: dict) -> float:
    cells = filter(None, alert["transitions"] or [])
    category_cells = [
        cell
        for cell in cells
        if [cell["previous_label"], cell["latest_label"]].count(alert["category"]) == 1
    ]
    customer_count = sum(cell["customers"] or 0 for cell in category_cells)
    feed_counts = [cell["fed"] for cell in category_cells if cell["fed"] is not None]
    return (
        1 - sum(feed_counts) / customer_count if customer_count and feed_counts else 0.5
    )


def test_backtest_beats_feed_only_baseline_without_label_leakage(
    spark, sample_tables, past_alerts, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "driftgauge"):
        backtest_df = drift_cause_backtest(spark, sample_tables)
    alerts = {alert["alert_id"]: alert for alert in past_alerts.to_pylist()}
    rows = backtest_df.collect()
    fault_labels = [row.cause == FAULT for row in rows]
    baseline_auc = roc_auc(
        [unannounced_share(alerts[row.alert_id]) for row in rows], fault_labels
    )
    assert roc_auc([row.p_fault for row in rows], fault_labels) > max(baseline_auc, 0.9)
    assert (
        f"{FAULT}: {sum(row.cause == row.verdict == FAULT for row in rows)} verdicts right"
        in caplog.text
    )

    for row in rows:
        assert alerts[row.alert_id]["alerted_at"].year >= 2024
        alerts[row.alert_id]["cause"] = SHIFT if row.cause == FAULT else FAULT
    pq.write_table(
        pa.Table.from_pylist(list(alerts.values()), past_alerts.schema),
        tmp_path / "past_alerts.parquet",
    )
    flipped_labels_df = drift_cause_backtest(spark, tmp_path)
    assert to_row_multiset(flipped_labels_df, "alert_id", "p_fault") == to_row_multiset(
        backtest_df, "alert_id", "p_fault"
    )


def test_fault_probability_is_half_without_training_data(spark, sample_tables):
    backtest_df = drift_cause_backtest(
        spark, sample_tables, split_at=datetime(2000, 1, 1, tzinfo=UTC)
    )
    assert set(to_row_multiset(backtest_df, "p_fault", "verdict")) == {(0.5, FAULT)}
