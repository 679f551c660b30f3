"""Tests for the ML and statistical jobs: accuracy on held-out rows and detection of injected faults."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from driftgauge.plans.drift.joint import snapshot_classifier_drift
from driftgauge.plans.drift.rankings import rare_category_shifts
from driftgauge.plans.models.responses import RESPONSE_INPUTS, response_model_decay
from driftgauge.plans.numeric.clusters import CLUSTER_FEATURES, customer_cluster_drift
from driftgauge.plans.numeric.units import numeric_unit_changes
from driftgauge.plans.transitions.verdicts import drift_cause_verdict
from tests.comparing import roc_auc, run_query, to_row_multiset
from tests.made_up import at, write_input, write_weeks


def baseline_scores(cells: list[tuple]) -> pd.Series:
    """Sum the target-encoded features per example, given ``example, trains, outcome, variable, value`` rows."""
    pdf = pd.DataFrame(
        cells, columns=["example", "trains", "outcome", "variable", "value"]
    )
    train_labels = pdf.outcome.astype(float).where(pdf.trains)
    rates = train_labels.groupby([pdf.variable, pdf.value], dropna=False).transform(
        "mean"
    )
    return rates.fillna(train_labels.mean()).groupby(pdf.example).sum()


def test_snapshot_classifier_meets_baseline_auc_on_held_out_customers(
    spark, tables, tmp_path
):
    cells = run_query(
        tables,
        """SELECT (if(table_version = latest_version, 'latest', 'previous'), id), id % 5 <> 0,
               table_version = latest_version, variable, value
        FROM cells JOIN newest_monitored USING (variable)
        WHERE id_rows = 1 AND table_version IN (latest_version, previous_version)""",
    )
    baseline = baseline_scores(cells).to_dict()
    predictions = snapshot_classifier_drift(
        spark, tables, ranking_table=str(tmp_path)
    ).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        (*example, example[1] % 5 == 0) for example in baseline
    )

    held_out = [row for row in predictions if row.held_out]
    labels = [row.side == "latest" for row in held_out]
    auc = roc_auc([row.p_latest for row in held_out], labels)
    assert auc >= roc_auc([baseline[row[:2]] for row in held_out], labels) - 0.03
    top_feature = spark.read.parquet(str(tmp_path)).where("place = 1").first()
    assert top_feature.drift_score == pytest.approx(auc)
    assert (top_feature.variable,) in run_query(
        tables, "SELECT variable FROM published_drift WHERE rn2 = 2 AND pct_diff > 5"
    )


def test_snapshot_classifier_does_not_train_on_held_out_customers(spark, tmp_path):
    weeks = [
        [
            (customer_id, week if customer_id % 5 == 0 else "same")
            for customer_id in range(50)
        ]
        for week in ("old", "new")
    ]
    predictions_df = snapshot_classifier_drift(
        spark, write_weeks(tmp_path, "customer_id bigint, ind_mark string", *weeks)
    )
    assert to_row_multiset(predictions_df, "p_latest") == {(0.5,): 100}


def test_response_model_meets_baseline_auc_on_later_weeks(spark, tables, tmp_path):
    cells = run_query(
        tables,
        f"""SELECT (contact_id, table_version, week, responded), contacted_at < '2025-03-03', responded, variable, value
        FROM (FROM contacts ASOF JOIN table_commits ON contacted_at >= commit_ts) JOIN cells USING (table_version)
        WHERE id = customer_id AND id_rows = 1 AND responded IS NOT NULL AND variable IN {RESPONSE_INPUTS}""",
    )
    baseline = baseline_scores(cells).to_dict()
    predictions = response_model_decay(
        spark, tables, quality_table=str(tmp_path)
    ).collect()
    assert sorted(row[:4] for row in predictions) == sorted(
        {example for example, is_train, *_ in cells if not is_train}
    )
    assert all(0 <= row.p_response <= 1 for row in predictions)

    labels = [row.responded for row in predictions]
    auc = roc_auc([row.p_response for row in predictions], labels)
    assert auc >= roc_auc([baseline[row[:4]] for row in predictions], labels) - 0.02
    by_week = pd.DataFrame(predictions, columns=predictions[0].__fields__).groupby(
        "week"
    )
    assert dict(
        spark.read.parquet(str(tmp_path)).select("week", "auc").collect()
    ) == pytest.approx(
        {
            week: roc_auc(list(week_pdf.p_response), week_pdf.responded)
            for week, week_pdf in by_week
        }
    )


def test_centroids_are_means_of_assigned_points(spark, tables):
    rows = np.array(
        run_query(
            tables,
            f"SELECT on_latest, {', '.join(CLUSTER_FEATURES.values())} FROM newest_rows",
        ),
        float,
    )
    rows = rows[np.isfinite(rows).all(axis=1)]
    is_latest, points = rows[:, 0] == 1, rows[:, 1:]
    points = (points - points[~is_latest].mean(axis=0)) / points[~is_latest].std(axis=0)

    clusters = sorted(customer_cluster_drift(spark, tables).collect())
    centroids = np.array([cluster[1:5] for cluster in clusters])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [cluster.cluster_no for cluster in clusters] == list(range(1, 9))
    assert (
        distances[~is_latest].min(axis=1).sum() <= 0.6 * (points[~is_latest] ** 2).sum()
    )
    for index, cluster in enumerate(clusters):
        in_cluster = distances.argmin(axis=1) == index
        assert (cluster.freq_previous, cluster.freq_latest) == (
            sum(in_cluster & ~is_latest),
            sum(in_cluster & is_latest),
        )
        assert (
            np.linalg.norm(
                points[in_cluster & ~is_latest].mean(axis=0) - centroids[index]
            )
            <= 0.1
        )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_cluster_count_matches_distinct_points_up_to_k(
    spark, tmp_path, distinct_points
):
    previous = [
        (float(point), 7.0)
        for point in range(distinct_points)
        for _ in range(1 if point else 500)
    ]
    folder = write_weeks(tmp_path, "x double, constant double", previous, [(1.0, 8.0)])
    assert (
        customer_cluster_drift(
            spark, folder, axes={"c_x": "x", "c_constant": "constant"}
        ).count()
        == distinct_points
    )


def test_classifies_each_injected_drift_cause(spark, tmp_path):
    def make_customer_row(customer_id: int, week: int) -> tuple:
        base_value = "ab"[customer_id % 2]
        is_affected = customer_id % 4 == 0
        return (
            customer_id,
            None if is_affected and week == 1 else base_value,
            base_value.upper() if week >= 1 else base_value,
            "b" if is_affected and week >= 1 else base_value,
            "b" if is_affected and week >= 1 else base_value,
            "partner" if customer_id >= 200 else "shop",
        )

    schema = "customer_id int, ind_lost string, ind_renamed string, ind_moved string, ind_told string, ind_via string"
    folder = write_weeks(
        tmp_path,
        schema,
        *[
            [make_customer_row(n, w) for n in range(260 if w == 3 else 200)]
            for w in range(4)
        ],
    )
    sent_at = at("01-08 12:00")
    write_input(
        tmp_path,
        "feature_updates",
        [
            (n, n, sent_at, sent_at, "", "set", "ind_told", "b")
            for n in range(0, 200, 4)
        ],
    )
    assert set(
        to_row_multiset(
            drift_cause_verdict(spark, folder),
            "latest_week",
            "variable",
            "verdict",
            "cause",
        )
    ) == {
        (date(2025, 1, 13), "ind_lost", "upstream_fault", "values_lost"),
        (date(2025, 1, 20), "ind_lost", "upstream_fault", "recovery"),
        (date(2025, 1, 13), "ind_renamed", "upstream_fault", "relabelled"),
        (date(2025, 1, 13), "ind_moved", "upstream_fault", "reclassified"),
        (date(2025, 1, 13), "ind_told", "population_shift", "announced_changes"),
        (date(2025, 1, 27), "ind_via", "population_shift", "customer_turnover"),
    }


def test_every_alert_gets_one_verdict(spark, tables):
    verdicts = drift_cause_verdict(spark, tables).collect()
    alerts = run_query(
        tables,
        "SELECT latest_week, variable, category, pct_diff FROM filled_drift WHERE abs(pct_diff) > 5",
    )
    assert sorted(row[:4] for row in verdicts) == sorted(alerts)
    assert {row.variable for row in verdicts if row.cause == "retyped"} == {
        "hh_vehicles"
    }


def test_detects_unit_change_in_single_source(spark, tmp_path):
    rng = random.Random(5)
    previous = [
        (customer_id, "crm" if customer_id < 40 else "web", rng.uniform(10, 900))
        for customer_id in range(400)
    ]
    latest = [
        (n, source, spend * rng.uniform(0.95, 1.05) * (100 if n < 30 else 1))
        for n, source, spend in previous
    ]
    folder = write_weeks(
        tmp_path,
        "customer_id bigint, source_system string, spend double",
        previous,
        latest,
    )
    changes_df = numeric_unit_changes(
        spark, folder, variables=["spend"], segment_columns=["source_system"]
    )
    assert changes_df.collect() == [
        (date(2025, 1, 13), "spend", "source_system", "crm", 2, 30, 40, 75.0)
    ]


def test_reports_rare_category_only_if_growth_is_significant(spark, tmp_path):
    weekly_counts = [
        {"common": 1979, "surging": 20, "noisy": 1},
        {"common": 1916, "surging": 80, "noisy": 4},
    ]
    weeks = [
        [(category,) for category, count in week.items() for _ in range(count)]
        for week in weekly_counts
    ]
    shifts_df = rare_category_shifts(
        spark, write_weeks(tmp_path, "ind_kind string", *weeks)
    )
    assert to_row_multiset(shifts_df, "category", "pct_diff", "share_ratio") == {
        ("surging", 3.0, 4.0): 1
    }
