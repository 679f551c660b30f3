"""Test that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from driftgauge.plans.drift.breakdowns import drift_from_sample
from driftgauge.plans.drift.categories import heavy_categories_approx
from driftgauge.plans.monitoring.columns import categorical_columns_approx
from driftgauge.plans.numeric.profiles import numeric_quantiles_approx
from driftgauge.plans.population.turnover import population_overlap_approx
from driftgauge.plans.transitions.customers import transition_examples
from driftgauge.plans.transitions.outlook import drift_permutation_test
from tests.comparing import run_query, run_sql_definition, to_row_multiset
from tests.made_up import at, write_input, write_weeks


def test_distinct_counts(spark, tables):
    estimates = {
        row.variable: row for row in categorical_columns_approx(spark, tables).collect()
    }
    exact = {
        row["variable"]: row
        for row in run_sql_definition(tables, "categorical_columns").to_pylist()
    }
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        for count_column in ("distinct_latest", "distinct_previous"):
            assert row[count_column] == pytest.approx(
                exact[name][count_column], rel=0.06
            )
        assert row.is_categorical == exact[name]["is_categorical"]


def test_quantiles(spark, tables):
    groups = run_query(
        tables,
        "SELECT table_version, variable, list(x) FROM numbers WHERE x IS NOT NULL GROUP BY ALL",
    )
    values = {(version, name): np.array(numbers) for version, name, numbers in groups}
    estimates = numeric_quantiles_approx(spark, tables).collect()
    assert Counter(
        (row.table_version, row.variable) for row in estimates
    ) == dict.fromkeys(values, 7)
    for version, name, percentile, finite_rows, estimate in estimates:
        exact = values[version, name]
        assert finite_rows == len(exact) and estimate in exact
        assert (exact <= estimate).sum() >= (percentile / 100 - 0.001) * finite_rows - 1
        assert (exact < estimate).sum() <= (percentile / 100 + 0.001) * finite_rows + 1


def test_frequent_values(spark, tables):
    exact_counts = run_query(
        tables,
        """SELECT week, variable, value, count(*), total FROM cells JOIN filled_weeks USING (table_version)
        WHERE variable IN ('hh_postcode', 'ind_employer') AND value IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:] for row in heavy_categories_approx(spark, tables).collect()
    }
    assert estimates.keys() <= {
        row[:3] for row in exact_counts if row[3] >= 0.004 * row[4]
    }
    for *key, row_count, total in exact_counts:
        if row_count >= 0.005 * total:
            assert estimates[tuple(key)] == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rows = [("common" if i % 150 == 0 else f"rare {i}",) for i in range(300_000)]
    estimates_df = heavy_categories_approx(
        spark, write_weeks(tmp_path, "ind_employer string", rows), ["ind_employer"]
    )
    assert estimates_df.select("category", "estimated_rows").collect() == [
        ("common", pytest.approx(2000, abs=300))
    ]


def test_overlap(spark, tables):
    weeks = run_query(
        tables,
        "SELECT week, list(DISTINCT id) FROM cells JOIN weeks USING (table_version) GROUP BY week",
    )
    ids_by_week = {week: set(ids) - {None} for week, ids in sorted(weeks)}
    estimates = {
        row[:2]: row[2:] for row in population_overlap_approx(spark, tables).collect()
    }
    assert estimates == {
        (older, newer): pytest.approx(
            (len(a), len(b), len(a | b), len(a & b)), rel=0.03
        )
        for (older, a), (newer, b) in combinations(ids_by_week.items(), 2)
    }


def test_overlap_reuses_sketches_of_expired_snapshots_and_refreshes_reloaded_week(
    spark, tmp_path
):
    def make_id_rows(start: int, end: int) -> list[tuple]:
        return [(customer_id,) for customer_id in range(start, end)]

    sketch_path = str(tmp_path / "sketches")
    initial_dir = write_weeks(
        tmp_path / "first",
        "customer_id bigint",
        make_id_rows(0, 100_000),
        make_id_rows(0, 10),
    )
    population_overlap_approx(spark, initial_dir, sketch_table=sketch_path)

    reloaded_dir = write_weeks(
        tmp_path / "later", "customer_id bigint", [], [], make_id_rows(60_000, 150_000)
    )
    write_input(
        tmp_path / "later", "table_commits", [(3, at("01-13 09:00"), "WRITE", None)]
    )
    (overlap,) = population_overlap_approx(
        spark, reloaded_dir, sketch_table=sketch_path
    ).collect()
    assert overlap[2:] == pytest.approx((100_000, 90_000, 150_000, 40_000), rel=0.04)


def test_sampled_drift(spark, tables):
    eligible_counts = run_query(
        tables,
        """SELECT if(table_version = latest_version, 'latest', 'previous'), variable, coalesce(value, '(null)'),
               count(*), sum(count(*)) OVER (PARTITION BY table_version, variable)
        FROM cells JOIN newest_monitored USING (variable)
        WHERE id_rows = 1 AND table_version IN (latest_version, previous_version) GROUP BY 1, 2, 3, table_version""",
    )
    estimates = {row[:2]: row for row in drift_from_sample(spark, tables).collect()}
    (sample_sizes,) = {
        (("latest", row.sampled_latest), ("previous", row.sampled_previous))
        for row in estimates.values()
    }
    for side, name, category, row_count, total in eligible_counts:
        sample_size = dict(sample_sizes)[side]
        sample_pct = (
            estimates[name, category][f"pct_{side}"]
            if (name, category) in estimates
            else 0
        )
        assert sample_size == pytest.approx(total / 10, abs=1.5 * math.sqrt(total) + 1)
        assert sample_pct == pytest.approx(
            100 * row_count / total, abs=250 / math.sqrt(sample_size)
        )


def test_both_weeks_sample_the_same_customers(spark, tmp_path):
    rows = [
        (customer_id, f"own value {customer_id}") for customer_id in range(0, 5000, 10)
    ]
    data_dir = write_weeks(
        tmp_path, "customer_id bigint, ind_note string", rows, reversed(rows)
    )
    assert set(to_row_multiset(drift_from_sample(spark, data_dir), "pct_diff")) == {
        (0.0,)
    }


def test_transition_examples_sample_matching_customers(spark, tables):
    transitions = run_query(
        tables,
        """SELECT variable, previous_value, latest_value, list(id)
        FROM matched JOIN newest_categorical USING (rn1, variable)
        WHERE rows_previous = 1 AND rows_latest = 1 AND previous_value IS DISTINCT FROM latest_value GROUP BY ALL""",
    )
    examples = to_row_multiset(transition_examples(spark, tables))
    examples_by_transition = defaultdict(list)
    for row in examples.elements():
        examples_by_transition[row[:3]].append(row[3:])
    assert examples_by_transition.keys() == {
        transition[:3] for transition in transitions
    }
    for *transition, customer_ids in transitions:
        ranks, group_sizes, sampled_ids = zip(
            *sorted(examples_by_transition[tuple(transition)])
        )
        assert ranks == (1, 2, 3, 4, 5)[: len(customer_ids)] and set(group_sizes) == {
            len(customer_ids)
        }
        assert len(set(sampled_ids) & set(customer_ids)) == len(sampled_ids)
    assert to_row_multiset(transition_examples(spark, tables)) == examples


def test_permutation_p_values_approximate_exact_values(spark, tmp_path):
    def compute_net_shift(transitions) -> int:
        return (
            Counter(new for _, new in transitions)
            - Counter(old for old, _ in transitions)
        ).total()

    small_sample = (
        [("a", "b")] * 4 + [("b", None)] * 3 + [(None, "a"), ("a", "c"), ("c", "b")]
    )
    large_sample = [("a", "b")] * 160 + [("b", "a")] * 140
    null_distribution = [
        compute_net_shift(transitions)
        for transitions in product(*[(pair, pair[::-1]) for pair in small_sample])
    ]
    binomial_p_value = (
        sum(math.comb(300, k) for k in range(301) if abs(2 * k - 300) >= 20) / 2**300
    )

    padded_sample = small_sample + [("d", "d")] * (
        len(large_sample) - len(small_sample)
    )
    weeks = [
        [
            (n, x[side], y[side], "same")
            for n, (x, y) in enumerate(zip(padded_sample, large_sample))
        ]
        for side in (0, 1)
    ]
    data_dir = write_weeks(
        tmp_path,
        "customer_id bigint, ind_few string, ind_many string, ind_none string",
        *weeks,
    )
    results = sorted(drift_permutation_test(spark, data_dir).collect())
    assert results == [
        (
            "ind_few",
            10,
            4,
            pytest.approx(np.mean(np.array(null_distribution) >= 4), abs=0.06),
        ),
        ("ind_many", 300, 20, pytest.approx(binomial_p_value, abs=0.06)),
        ("ind_none", 0, 0, 1.0),
    ]
    assert sorted(drift_permutation_test(spark, data_dir).collect()) == results
