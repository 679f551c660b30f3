"""Test the iterative jobs against brute-force implementations, on both the small-data and large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import pandas as pd
import pytest

from driftgauge.operators import components, joins
from driftgauge.plans.population.reweighting import population_reweighting
from driftgauge.plans.transitions.causes import drift_root_cause_slices
from driftgauge.plans.transitions.outlook import transition_share_projection
from tests.comparing import run_query

LATEST_TRANSITIONS_SQL = (
    "SELECT variable, id, previous_category, latest_category FROM traced WHERE rn1 = 1"
)


def expected_projections(folder: str, horizons) -> dict:
    transition_counts = defaultdict(Counter)
    for variable, _, old, new in run_query(folder, LATEST_TRANSITIONS_SQL):
        transition_counts[variable][old, new] += 1
    expected = {}
    for variable, counts in transition_counts.items():
        old_counts, new_counts = Counter(old for old, _ in counts.elements()), Counter(
            new for _, new in counts.elements()
        )
        shares = initial = {
            category: 100 * new_counts[category] / counts.total()
            for category in old_counts | new_counts
        }
        for week in range(1, max(horizons) + 1):
            next_shares = {
                category: 0 if old_counts[category] else share
                for category, share in shares.items()
            }
            for (old, new), count in counts.items():
                next_shares[new] += shares[old] * count / old_counts[old]
            shares = next_shares
            if week in horizons:
                expected |= {
                    (variable, cat, week): pytest.approx(
                        (initial[cat], shares[cat]), abs=1e-9
                    )
                    for cat in initial
                }
    return expected


def expected_reweighting(folder: str, iterations: int) -> dict:
    cells = run_query(
        folder,
        """SELECT table_version = latest_version, row_no, variable, coalesce(value, '(null)')
        FROM cells JOIN newest_monitored USING (variable) WHERE table_version IN (latest_version, previous_version)""",
    )
    wide_pdf = pd.DataFrame(cells).pivot(index=[0, 1], columns=2, values=3)
    previous = wide_pdf.xs(False)
    latest = wide_pdf.xs(True)
    weights = pd.Series(1.0, latest.index)
    for variable in ["ind_signup_source", "ind_age_band", "hh_region"] * iterations:
        factors = previous[variable].value_counts(normalize=True) / (
            weights.groupby(latest[variable]).sum() / weights.sum()
        )
        weights = weights * latest[variable].map(factors).fillna(0)
    expected = {}
    for variable in wide_pdf:
        counts = [
            previous[variable].value_counts(),
            latest[variable].value_counts(),
            weights.groupby(latest[variable]).sum(),
        ]
        for category in set(wide_pdf[variable]):
            expected[variable, category] = pytest.approx(
                [100 * freqs.get(category, 0) / freqs.sum() for freqs in counts]
            )
    return expected


def check_projection(spark, folder: str) -> None:
    projected = {
        row[:3]: row[3:] for row in transition_share_projection(spark, folder).collect()
    }
    assert projected == expected_projections(folder, (1, 4, 13, 52))


def check_reweighting(spark, folder: str) -> None:
    reweighted = population_reweighting(spark, folder).collect()
    assert {row[:2]: row[2:] for row in reweighted} == expected_reweighting(folder, 20)


def check_projection_and_reweighting(spark, *folders: str) -> None:
    """Check 52 projected weeks and 20 raking iterations concurrently, since both are latency-bound on small tables."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(check, spark, folder)
            for folder in folders
            for check in (check_projection, check_reweighting)
        ]
    for future in futures:
        future.result()


def test_share_projection_and_reweighting(spark, sample_tables, odd_tables):
    check_projection_and_reweighting(spark, sample_tables, odd_tables)


def test_share_projection_and_reweighting_without_broadcast(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    check_projection_and_reweighting(spark, odd_tables)


def test_reweighting_to_empty_week_returns_null_adjusted_shares(
    spark, empty_previous_tables
):
    shares = population_reweighting(spark, empty_previous_tables).collect()
    assert {
        (row.pct_previous, row.pct_latest > 0, row.pct_adjusted) for row in shares
    } == {(None, True, None)}


def test_root_cause_slices(spark, tables):
    ids_by_condition = defaultdict(set)
    changed_ids_by_variable = defaultdict(set)
    for variable, customer_id, old, new in run_query(tables, LATEST_TRANSITIONS_SQL):
        ids_by_condition[variable, old].add(customer_id)
        changed_ids_by_variable[variable] |= {customer_id} if old != new else set()
    all_ids = set().union(*ids_by_condition.values())
    sources_sql = "SELECT id, previous_category FROM matched WHERE rn1 = 1 AND variable = 'source_system'"
    for customer_id, source in run_query(tables, sources_sql):
        ids_by_condition["source_system", source].add(customer_id)

    expected = []
    for target, changed_ids in changed_ids_by_variable.items():
        change_rate = Fraction(len(changed_ids), len(all_ids))
        slice_ids, gain = all_ids, 0
        for step in (1, 2, 3) if change_rate > Fraction(5, 100) else ():
            slices = {
                condition: slice_ids & ids_by_condition[condition]
                for condition in sorted(ids_by_condition)
            }
            gains = {
                condition: len(ids & changed_ids) - len(ids) * change_rate
                for condition, ids in slices.items()
            }
            best_condition = max(gains, key=gains.get)
            if gains[best_condition] <= gain:
                break
            slice_ids, gain = slices[best_condition], gains[best_condition]
            expected.append(
                (
                    target,
                    step,
                    *best_condition,
                    len(slice_ids),
                    len(slice_ids & changed_ids),
                )
            )
    assert expected and sorted(
        drift_root_cause_slices(spark, tables).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "length, broadcast_bytes", [(128, joins.BROADCAST_BYTES), (8, 0)]
)
def test_interleaved_ascending_chains_converge_in_logarithmic_rounds(
    spark, monkeypatch, length, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    num_chains = 40
    edges_df = spark.range(num_chains, num_chains * length, numPartitions=8).selectExpr(
        "id", f"id - {num_chains}"
    )
    _, *rounds = components.iter_star_rounds(edges_df)
    assert len(rounds) <= math.log2(length)
    assert sorted(rounds[-1].collect()) == [
        (node, node % num_chains) for node in range(num_chains, num_chains * length)
    ]


def test_connected_components_for_chain_star_pair_and_singleton(spark):
    nodes = random.Random(3).sample(range(-300, 700), 700)
    chain = nodes[:400]
    star = nodes[400:697]
    pair = nodes[697:699]
    singleton = nodes[699]
    memberships = [
        (key + offset, node) for key, node in enumerate(chain) for offset in (0, 1)
    ]
    memberships += (
        [(-1, node) for node in star]
        + [(-2, node) for node in pair]
        + [(-3, singleton)]
    )
    components_df = components.linked_groups(
        spark.createDataFrame(memberships, "key bigint, node bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(group)) for group in (chain, star, pair) for node in group
    )
