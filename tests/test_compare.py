"""Test the distribution and transition monitors on small in-memory DataFrames."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, struct

from driftgauge import ColumnRules, Settings, compare_distributions, compare_transitions
from driftgauge.operators import cardinality, crosstab, joins
from driftgauge.operators.sides import union_sides
from tests.comparing import to_row_multiset
from tests.made_up import at


@pytest.fixture
def tiers(spark):
    """Return a factory that builds a snapshot in which customers 0, 1, ... have the given tiers."""
    return lambda *values, dtype="string": spark.createDataFrame(
        list(enumerate(values)), f"customer_id bigint, ind_tier {dtype}"
    )


def test_drift_returns_counts_percentages_and_flags(tiers):
    drift_df = compare_distributions(tiers("a", "a", "c"), tiers("a", "a", "b", "b"))
    assert to_row_multiset(drift_df) == {
        ("a", 2, 2, 66.6667, 50.0, 0, 16.6667, "Significant Change", "ind_tier"): 1,
        ("b", 0, 2, 0.0, 50.0, -2, -50.0, "Significant Change", "ind_tier"): 1,
        ("c", 1, 0, 33.3333, 0.0, 1, 33.3333, "Significant Change", "ind_tier"): 1,
    }


@pytest.mark.parametrize(
    "threshold, flag", [(5.0, "No Significant Change"), (4.9999, "Significant Change")]
)
def test_drift_is_flagged_only_above_threshold(tiers, threshold, flag):
    drift_df = compare_distributions(
        tiers(*"a" * 11, *"b" * 9), tiers("a", "b"), Settings(threshold=threshold)
    )
    assert to_row_multiset(drift_df, "pct_diff", "drift_flag") == {
        (5.0, flag): 1,
        (-5.0, flag): 1,
    }


def test_null_is_grouped_with_placeholder_in_drift_but_not_crosstab(tiers):
    latest_df = tiers(None, "(null)", "a")
    previous_df = tiers("(null)", None, "a")
    assert set(
        to_row_multiset(
            compare_distributions(latest_df, previous_df), "category", "freq_latest"
        )
    ) == {("(null)", 2), ("a", 1)}
    assert set(
        to_row_multiset(
            compare_transitions(latest_df, previous_df),
            "previous_value",
            "latest_value",
            "transition_type",
        )
    ) == {
        ("(null)", None, "missing_in_latest"),
        (None, "(null)", "new_in_latest"),
        ("a", "a", "stayed"),
    }


def test_type_change_is_reported_as_total_drift(tiers):
    drift_df = compare_distributions(tiers(1.0, dtype="double"), tiers(1, dtype="int"))
    assert set(to_row_multiset(drift_df, "category", "pct_diff")) == {
        ("1.0", 100.0),
        ("1", -100.0),
    }


def test_empty_snapshot_has_null_percentages_and_is_not_flagged(tiers):
    drift_df = compare_distributions(tiers("a"), tiers())
    assert set(to_row_multiset(drift_df)) == {
        ("a", 1, 0, 100.0, None, 1, None, "No Significant Change", "ind_tier")
    }


def test_timestamps_are_formatted_in_utc(tiers):
    snapshot_df = tiers(
        at("01-06 23:30"), at("01-06 23:30:00.000001"), dtype="timestamp"
    )
    expected = {("2025-01-06 23:30:00",): 1, ("2025-01-06 23:30:00.000001",): 1}
    assert (
        to_row_multiset(compare_distributions(snapshot_df, snapshot_df), "category")
        == expected
    )
    assert (
        to_row_multiset(compare_transitions(snapshot_df, snapshot_df), "latest_value")
        == expected
    )


def test_column_missing_from_one_snapshot_is_skipped_and_logged(tiers, caplog):
    latest_df = tiers("a").withColumn("hh_Size", lit(1))
    drift_df = compare_distributions(
        latest_df, tiers("a").withColumn("hh_size", lit(1))
    )
    assert set(to_row_multiset(drift_df, "variable")) == {("ind_tier",)}
    assert "hh_Size" in caplog.text


def test_column_rules_match_literally():
    names = [
        "hh_a",
        "HH_b",
        "hhx",
        "ind_value_band",
        "ind_spend_value",
        "hh_x_scr",
        "customer_id",
        "region",
    ]
    assert ColumnRules().select(names) == ("hh_a", "ind_value_band")
    assert ColumnRules(prefixes=(), include_columns=("region", "hh_x_scr")).select(
        names
    ) == ("hh_x_scr", "region")


def test_monitors_handle_special_column_names_and_nested_types(spark):
    names = ["a.b", "c`d", "id", "values", "key", "is_latest", "variable", "count"]
    parity = col("id") % 2
    nested_columns = create_map(lit("k"), parity).alias("map"), struct(parity).alias(
        "struct"
    )
    snapshot_df = spark.range(4).select(
        col("id").alias("the.id"),
        *[parity.alias(name) for name in names],
        *nested_columns,
    )
    expected = {(name,): 2 for name in snapshot_df.columns[1:]}
    assert (
        to_row_multiset(
            compare_distributions(
                snapshot_df, snapshot_df, columns=snapshot_df.columns[1:]
            ),
            "variable",
        )
        == expected
    )
    assert (
        to_row_multiset(
            compare_transitions(snapshot_df, snapshot_df, Settings(id_column="the.id")),
            "variable",
        )
        == expected
    )


def test_crosstab_returns_all_five_transition_types_with_percentages(tiers):
    crosstab_df = compare_transitions(
        tiers("a", "a", "b", None, None, "b"), tiers("a", "a", "a", "b", None)
    )
    assert set(to_row_multiset(crosstab_df)) == {
        ("ind_tier", "a", "a", 2, 66.67, "stayed", 100.0),
        ("ind_tier", "a", "b", 1, 33.33, "moved", 50.0),
        ("ind_tier", "b", None, 1, 100.0, "missing_in_latest", 50.0),
        ("ind_tier", None, None, 1, 50.0, "both_null", 50.0),
        ("ind_tier", None, "b", 1, 50.0, "new_in_latest", 50.0),
    }


@pytest.mark.parametrize(
    "max_joined, max_per_key", [(1000, 1000), (16, 1000), (16, 20), (0, 0)]
)
def test_crosstab_matches_full_outer_join_for_every_strategy(
    spark, monkeypatch, max_joined, max_per_key
):
    monkeypatch.setattr(crosstab, "MAX_JOINED_ROWS", max_joined)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", max_per_key)
    rng = random.Random(1)
    previous, latest = [
        [
            (
                rng.choice([None, 0, unmatched_id, rng.randrange(40)]),
                rng.choice(["a", "b", "", None]),
            )
            for _ in range(120)
        ]
        for unmatched_id in (100, 200)
    ]
    matched_ids = {customer_id for customer_id, _ in previous} & {
        customer_id for customer_id, _ in latest
    } - {None}
    expected = Counter(
        (old, new)
        for old_id, old in previous
        for new_id, new in latest
        if old_id == new_id and old_id in matched_ids
    )
    expected.update(
        (old, None) for customer_id, old in previous if customer_id not in matched_ids
    )
    expected.update(
        (None, new) for customer_id, new in latest if customer_id not in matched_ids
    )

    snapshot_dfs = [
        spark.createDataFrame(rows, "customer_id int, tier string")
        for rows in (latest, previous)
    ]
    cells = compare_transitions(*snapshot_dfs).collect()
    assert {
        (cell.previous_value, cell.latest_value): cell["count"] for cell in cells
    } == expected
    counts_by_type = (
        crosstab.transition_type_counts(
            union_sides(*snapshot_dfs), "customer_id", ["tier"]
        )
        .drop("variable")
        .first()
    )
    for transition_type, pair_count in counts_by_type.asDict().items():
        assert pair_count == sum(
            cell["count"] for cell in cells if cell.transition_type == transition_type
        )


# The synthetic strings cover encoding edge cases: invalid UTF-8, a trailing NUL, and a checksum collision.
@pytest.mark.parametrize(
    "value",
    [
        "array(x'ff', x'fe', x'61')[int(id % 3)]",
        "array('a', concat('a', chr(0)), 'café', '')[int(id % 4)]",
        "array('plumless', 'buckeroo')[int(id % 2)]",
        "double(array('0.0', '-0.0', 'NaN', '0.1')[int(id % 4)])",
        "float(array('0.0', '-0.0', 'NaN', '0.1')[int(id % 4)])",
        "id % 150",
    ],
)
def test_join_preserves_values(spark, value):
    snapshot_df = spark.range(300).selectExpr(
        "id AS customer_id", f"{value} AS feature"
    )
    crosstab_df = compare_transitions(
        snapshot_df, snapshot_df, Settings(max_cardinality=151)
    )
    expected_df = (
        snapshot_df.selectExpr("hex(string(feature)) AS text").groupBy("text").count()
    )
    assert to_row_multiset(
        crosstab_df.select(F.hex("latest_value"), "count")
    ) == to_row_multiset(expected_df)


@pytest.mark.parametrize("probe_rows, max_listed", [(3, 200), (1000, 200), (3, 0)])
def test_cardinality_filter_is_exact_for_every_strategy(
    spark, monkeypatch, probe_rows, max_listed
):
    monkeypatch.setattr(cardinality, "PROBE_ROWS", probe_rows)
    monkeypatch.setattr(cardinality, "MAX_LISTED_VALUES", max_listed)
    latest_df = spark.range(100).selectExpr(
        "id AS customer_id",
        "nullif(id % 2, 0) AS one_and_null",
        "if(id % 2 = 0, double('0.0'), double('-0.0')) AS both_zeros",
        "id = 99 AS two_at_the_very_end",
        "id % 19 AS nineteen",
        "id % 20 AS twenty",
        "id % 2 AS twenty_before",
    )
    crosstab_df = compare_transitions(
        latest_df, latest_df.withColumn("twenty_before", col("twenty"))
    )
    assert set(to_row_multiset(crosstab_df, "variable")) == {
        ("two_at_the_very_end",),
        ("nineteen",),
    }


def test_monitors_raise_without_eligible_columns_or_join_key(tiers):
    with pytest.raises(RuntimeError, match="no monitored column"):
        compare_distributions(tiers("a"), tiers("a").drop("ind_tier"))
    with pytest.raises(ValueError, match="customer_id"):
        compare_transitions(tiers("a", "b"), tiers("a", "b").drop("customer_id"))
    with pytest.raises(RuntimeError, match="at least 2 and fewer than 20"):
        compare_transitions(tiers("a", None), tiers("b", "b"))
