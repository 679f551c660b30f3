"""Test reports on small inputs against hand-calculated results, covering ties and threshold boundaries."""

from datetime import date, timedelta
from math import log, log2, sqrt

import pytest

from driftgauge import ColumnRules, Settings
from driftgauge.catalog import JOBS
from tests.made_up import at, write_input, write_weeks

WEEK_STARTS = [date(2025, 1, 6) + timedelta(weeks=offset) for offset in range(7)]
TIER_SCHEMA = "customer_id bigint, ind_tier string"


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name: str, expected: list[tuple], **options) -> None:
        actual = sorted(
            map(tuple, JOBS[job_name](spark, str(tmp_path), **options).collect())
        )
        expected_approx = [
            tuple(pytest.approx(x, abs=1e-8) if type(x) is float else x for x in row)
            for row in sorted(expected)
        ]
        assert actual == expected_approx

    return assert_job_output


def write_shares(folder, *weeks: dict[str | None, int]) -> None:
    write_weeks(
        folder,
        "ind_tier string",
        *[[(tier,) for tier in week for _ in range(week[tier])] for week in weeks]
    )


def test_distances_between_distributions(check, tmp_path):
    write_shares(tmp_path, {"a": 2, None: 2}, {}, {"a": 4}, {"a": 1})
    js_divergence = (log2(4 / 3) + 0.5 * log2(2 / 3) + 0.5 * log2(2)) / 2
    psi = 0.5 * log(2) + 0.4999 * log(5000)
    check(
        "drift_variable_scores",
        [
            (WEEK_STARTS[2], "ind_tier", 2, 0.5, js_divergence, psi, 8 / 3),
            (WEEK_STARTS[3], "ind_tier", 1, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_detects_association_drift_with_unchanged_marginals(check, tmp_path):
    correlated = [("a", "x", "p"), ("a", "x", "p"), ("b", "y", "p"), ("b", "y", "p")]
    independent = [("a", "x", "p"), ("a", "y", "p"), ("b", "x", "p"), ("b", "y", "q")]
    write_weeks(
        tmp_path, "one string, two string, Upper string", correlated, independent
    )
    check(
        "feature_association_drift",
        [
            ("one", "two", 1.0, 0.0, 0.5),
            ("Upper", "one", None, 0.57735, 0.25),
            ("Upper", "two", None, 0.57735, 0.25),
        ],
    )


def test_decomposes_drift_into_added_removed_changed_and_unmatchable_rows(
    check, tmp_path
):
    previous = [(1, "a"), (2, "a"), (3, "a"), (5, "a"), (5, "a"), (None, None)]
    write_weeks(
        tmp_path, TIER_SCHEMA, previous, [(1, "a"), (2, None), (4, None), (5, "a")]
    )
    expected = [
        ("ind_tier", "a", 5, 2, 0, 1, 0, 1, -1),
        ("ind_tier", "(null)", 1, 2, 1, 0, 1, 0, -1),
    ]
    check("drift_decomposition", expected)


def test_mass_reclassification_requires_ten_customers_and_excess_above_five_points(
    check, tmp_path
):
    history_counts = {
        "aab": 10,
        "aac": 11,
        "aaa": 179,
        "dde": 9,
        "ffg": 10,
        "hii": 20,
        "hhi": 10,
        "hhh": 10,
    }
    customers = list(
        enumerate(
            history for history, count in history_counts.items() for _ in range(count)
        )
    )
    write_weeks(
        tmp_path,
        TIER_SCHEMA,
        *[[(n, history[week]) for n, history in customers] for week in range(3)]
    )
    check(
        "mass_reclassification_alerts",
        [
            ("ind_tier", "a", "c", 11, 5.5, 0.0, 5.5),
            ("ind_tier", "f", "g", 10, 100.0, 0.0, 100.0),
        ],
    )


def test_tied_scores_share_a_decile(check, tmp_path):
    previous = [1.0, 1.0, 2.0, 3.0, 0.0, float("nan")]
    latest = [5.0, 9.0, 9.0, 7.0, float("inf"), 0.0]
    write_weeks(
        tmp_path,
        "customer_id bigint, spend double",
        enumerate(previous),
        enumerate(latest),
    )
    expected = [(1, 1, 1, 50.0), (1, 6, 1, 50.0), (6, 6, 1, 100.0), (8, 3, 1, 100.0)]
    check(
        "score_decile_migration",
        [("spend", *row) for row in expected],
        variables=["spend"],
    )


def test_update_reconciliation_reports_each_outcome(check, tmp_path):
    write_weeks(
        tmp_path,
        TIER_SCHEMA,
        enumerate("aaaaaa"),
        enumerate(["b", "a", "c", "a", "b", None]),
    )
    updates = [
        (0, "01-08", "x"),
        (0, "01-08", "b"),
        (1, "01-08", "b"),
        (2, "01-08", "b"),
        (3, "01-13 05:00:01", "b"),
        (4, "01-06 05:00", "b"),
        (5, "01-13 05:00", None),
    ]
    rows = [
        (n, customer, at(ts), at("03-01"), "crm", "set", "ind_tier", tier)
        for n, (customer, ts, tier) in enumerate(updates)
    ]
    write_input(tmp_path, "feature_updates", rows[::-1] * 2)
    outcomes = {
        "applied": 2,
        "not_applied": 1,
        "overridden": 1,
        "unchanged": 1,
        "unexplained": 1,
    }
    check(
        "update_reconciliation",
        [("ind_tier", *outcome) for outcome in outcomes.items()],
        features=["ind_tier"],
    )


def test_duplicate_ids_cause_join_fanout_but_null_ids_do_not(check, tmp_path):
    write_weeks(
        tmp_path,
        "customer_id bigint",
        zip([1, 1, 2, None, None]),
        zip([1, 1, 1, 2, 3, 3, None]),
    )
    check("crosstab_inflating_ids", [(1, 2, 3, 6, 50.0), (3, 0, 2, 2, 100 / 6)])


def test_monitored_columns_reports_each_exclusion_reason(check, tmp_path):
    write_weeks(tmp_path, TIER_SCHEMA, [], [])
    commit_days = ["01-06", "01-13", "01-14"]
    write_input(
        tmp_path,
        "table_commits",
        [(n, at(day), "WRITE", None) for n, day in enumerate(commit_days)],
    )
    expected = [
        ("hh_dropped", False, True, True, "not_current", True),
        ("customer_id", True, True, True, "excluded_name", False),
        ("HH_upper_value", True, True, True, "no_prefix", True),
        ("ind_new_scr", True, False, False, "excluded_suffix", False),
        ("ind_added", True, True, False, "skipped", False),
        ("ind_value_band", True, True, True, "monitored", True),
        ("asked_for", True, True, True, "monitored", True),
    ]
    schema_rows = [
        (2 - lag, pos, row[0], "string")
        for pos, row in enumerate(expected)
        for lag in range(3)
        if row[1 + lag]
    ]
    write_input(tmp_path, "version_columns", schema_rows)
    check(
        "monitored_columns",
        expected,
        settings=Settings(ColumnRules(include_columns=("asked_for",))),
    )
