"""Classification of drift alerts as genuine population shifts or upstream faults."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    inline_outer,
    lag,
    lit,
    nvl2,
    percentile,
    posexplode,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from driftgauge.functions.shares import (
    DRIFT_DECIMAL_PLACES,
    exceeds_threshold,
    rounded_percentage,
    sum_if,
)
from driftgauge.functions.values import (
    NULL_CATEGORY,
    as_category,
    column,
    is_distinct_from,
)
from driftgauge.operators.asof import with_version_in_force
from driftgauge.operators.causes import ABSENT, alert_evidence, with_fault_probability
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.feed import net_changes
from driftgauge.operators.sides import snapshot_position, week_at
from driftgauge.operators.tracing import build_timeline
from driftgauge.operators.unpivot import replace_slot_with_variable, texts
from driftgauge.plans.views import get_compared_shares
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION, Comparison
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source, has_input, read_input
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

SHIFT = "population_shift"
FAULT = "upstream_fault"
ALERT_KEY = ["latest_week", "variable", "category"]
SIDES = ("previous", "latest")

# Causes that represent a genuine change in the customer population. All others are faults.
GENUINE_DRIFT_CAUSES = ("customer_turnover", "announced_changes", "usual_movement")

# Faults confirmed by evidence outside the crosstab, regardless of what the crosstab shows.
CONFIRMED_FAULT_CAUSES = ("retyped", "broken_load", "recovery")


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for attributing an alert to a cause.

    A cause explains an alert if it accounts for at least the fraction ``enough`` of the change. Movement is normal
    up to ``usual_multiple`` times the category's historical median. A load is broken if it lost more than
    ``lost_rows_pct`` of the rows, or if the share of surplus rows (null or duplicate ids) changed by more than
    ``surplus_points`` percentage points.
    """

    enough: float = 0.5
    usual_multiple: float = 2.0
    lost_rows_pct: float = 20.0
    surplus_points: float = 5.0


def drift_cause_verdict(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    evidence: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Return each weekly drift alert with a ``verdict``, its most likely ``cause`` and the supporting evidence.

    If the source has resolved ``past_alerts``, a model trained on them predicts ``p_fault``, and the verdict
    is ``upstream_fault`` when ``p_fault >= 0.5`` or the cause is in ``CONFIRMED_FAULT_CAUSES``. Without them,
    ``p_fault`` is null, and the verdict is ``population_shift`` for ``GENUINE_DRIFT_CAUSES``. An alert that
    reverses a fault is a ``recovery``; one that reverses a genuine shift is classified on its own evidence.

    ``pct_moved`` is the net change in percentage points among customers matched across both weeks, and
    ``usual_pct_moved`` is its median absolute value in earlier weeks. ``announced_share`` is the fraction
    of their transitions confirmed by the change feed. ``earlier_alerts`` counts the category's earlier
    alerts, and ``reverses_alert`` indicates whether this alert reverses the previous week's.
    """
    table = open_feature_table(spark, source)
    comparisons = table.successive_pairs(table.filled_weeks, settings.rules)
    alerts_df = materialize(
        _build_alerts(get_compared_shares(table, comparisons), settings.threshold)
    )
    variables = sorted(
        name for (name,) in collect_metadata(alerts_df.select("variable").distinct())
    )

    crosstab_df = materialize(
        _weekly_crosstab_cells(table, variables, settings.id_column)
    )
    alert_causes_df = materialize(
        alerts_df.join(
            broadcast(_compute_load_changes(table, comparisons, settings.id_column)),
            ["latest_week", "variable"],
        )
        .join(_compute_category_flows(crosstab_df), ALERT_KEY, "left")
        .fillna(0, ["pct_moved", "null_pct_moved"])
        .withColumn("cause", _infer_cause(evidence))
    )
    return _flag_recoveries(
        _classify_alerts(alert_causes_df, crosstab_df, source)
    ).select(
        *ALERT_KEY,
        "pct_diff",
        when(col("is_fault"), FAULT).otherwise(SHIFT).alias("verdict"),
        "p_fault",
        "cause",
        "pct_moved",
        "usual_pct_moved",
        "announced_share",
        "row_change_pct",
        "retyped",
        "earlier_alerts",
        "reverses_alert",
    )


def drift_cause_backtest(
    spark: SparkSession,
    source: Source,
    split_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Backtest the classifier by training on older resolved alerts and evaluating on later ones.

    Returns each alert at or after ``split_at`` with its analyst-assigned ``cause``, and the ``p_fault`` and ``verdict``
    predicted by the model used in ``drift_cause_verdict``. Logs the correct and incorrect prediction counts per cause.
    """
    resolved_df = materialize(_read_resolved_alerts(spark, source))
    is_training = col("alerted_at") < lit(split_at)
    predictions_df = with_fault_probability(
        resolved_df.filter(~is_training), resolved_df.filter(is_training)
    )
    verdict = when(col("p_fault") >= 0.5, FAULT).otherwise(SHIFT)
    predictions_df = materialize(
        predictions_df.select("alert_id", "cause", "p_fault", verdict.alias("verdict"))
    )
    is_correct = col("verdict") == col("cause")
    for cause_counts in sorted(
        predictions_df.groupBy("cause")
        .agg(count_if(is_correct), count_if(~is_correct))
        .collect()
    ):
        log.info(
            "Alerts whose cause was %s: %d verdicts right, %d wrong.", *cause_counts
        )
    return predictions_df


def _read_resolved_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Read past alerts that have a timestamp and a known cause, deduplicate them by id and add their ``evidence``."""
    alerts_df = read_input(spark, source, "past_alerts")
    alerts_df = (
        alerts_df.filter(col("cause").isin(SHIFT, FAULT))
        .dropna(subset="alerted_at")
        .dropDuplicates(["alert_id"])
    )
    crosstab_df = alerts_df.select(
        "*",
        is_distinct_from("previous_type", "latest_type").alias("retyped"),
        inline_outer("transitions"),
    )
    return alert_evidence(crosstab_df, ["alert_id", "alerted_at", "cause"]).withColumn(
        "is_fault", col("cause") == FAULT
    )


def _classify_alerts(
    alerts_df: DataFrame, crosstab_df: DataFrame, source: Source
) -> DataFrame:
    """Add ``p_fault`` and ``is_fault`` to each alert, based on the evidence for its own week."""
    spark = alerts_df.sparkSession
    resolved_df = (
        materialize(_read_resolved_alerts(spark, source))
        if has_input(spark, source, "past_alerts")
        else None
    )
    if resolved_df is None or resolved_df.isEmpty():
        has_fault_cause = ~col("cause").isin(*GENUINE_DRIFT_CAUSES)
        return alerts_df.withColumns(
            {"p_fault": lit(None).cast("double"), "is_fault": has_fault_cause}
        )
    alert_cells_df = alerts_df.select(*ALERT_KEY, "retyped").join(
        crosstab_df, ["latest_week", "variable"], "left"
    )
    predictions_df = with_fault_probability(
        alerts_df.join(alert_evidence(alert_cells_df, ALERT_KEY), ALERT_KEY),
        resolved_df,
    )
    # Alerts for the same variable and week share a crosstab, and therefore a cause.
    predictions_df = predictions_df.withColumn(
        "p_fault", avg("p_fault").over(Window.partitionBy("latest_week", "variable"))
    )
    return predictions_df.withColumn(
        "is_fault", (col("p_fault") >= 0.5) | col("cause").isin(*CONFIRMED_FAULT_CAUSES)
    )


def _flag_recoveries(classified_df: DataFrame) -> DataFrame:
    """Flag alerts as recoveries if they follow a fault in a chain of reversals not explained by the change feed."""
    starts_chain = ~col("reverses_alert") | (col("cause") == "announced_changes")
    chain_id = count_if(starts_chain).over(
        Window.partitionBy(ALERT_KEY[1:]).orderBy("latest_week")
    )
    history_window = (
        Window.partitionBy(*ALERT_KEY[1:], "chain")
        .orderBy("latest_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = classified_df.withColumn("chain", chain_id).withColumn(
        "undoes_fault", count_if("is_fault").over(history_window) > 0
    )
    cause = when(
        col("undoes_fault") & ~col("cause").isin(*CONFIRMED_FAULT_CAUSES), "recovery"
    ).otherwise(col("cause"))
    return flagged_df.withColumns(
        {"cause": cause, "is_fault": col("is_fault") | col("undoes_fault")}
    )


def _infer_cause(evidence: EvidenceThresholds) -> Column:
    """Return the first matching cause, evaluating the rules from most to least specific."""
    net_change = col("pct_moved")
    null_net_change = col("null_pct_moved")
    is_turnover = F.abs(net_change) < evidence.enough * F.abs("pct_diff")
    is_broken_load = (
        col("row_change_pct") < -evidence.lost_rows_pct
    ) | exceeds_threshold("surplus_diff", evidence.surplus_points)
    is_null_driven = (col("category") == NULL_CATEGORY) | (
        try_divide(-null_net_change, net_change) >= evidence.enough
    )
    return (
        when(col("retyped"), "retyped")
        .when(is_turnover & is_broken_load, "broken_load")
        .when(
            ~is_turnover
            & (col("announced_share") >= evidence.enough)
            & ~is_null_driven,
            "announced_changes",
        )
        .when(is_turnover, "customer_turnover")
        .when(
            is_null_driven,
            when(null_net_change > 0, "values_lost").otherwise("values_filled"),
        )
        .when(col("kept") == 0, "relabelled")
        .when(
            F.abs(net_change) <= evidence.usual_multiple * col("usual_pct_moved"),
            "usual_movement",
        )
        .otherwise("reclassified")
    )


def _build_alerts(shares_df: DataFrame, threshold: float) -> DataFrame:
    """Return each week's categories whose drift exceeds the threshold, with a prior alert count and a reversal flag."""
    category_window = Window.partitionBy("variable", "category").orderBy("comparison")
    follows_alert = (
        lag("comparison").over(category_window).eqNullSafe(col("comparison") - 1)
    )
    reverses_previous = ~exceeds_threshold(
        col("pct_diff") + lag("pct_diff").over(category_window), threshold
    )
    return shares_df.filter(exceeds_threshold("pct_diff", threshold)).select(
        *ALERT_KEY,
        "pct_diff",
        (row_number().over(category_window) - 1).alias("earlier_alerts"),
        (follows_alert & reverses_previous).alias("reverses_alert"),
    )


def _compute_load_changes(
    table: FeatureTable, comparisons: Sequence[Comparison], id_column: str
) -> DataFrame:
    """Compute the changes in data type, row count and surplus row percentage for each week and variable."""
    distinct_counts_df = (
        table.rows(table.filled_weeks)
        .groupBy(VERSION)
        .agg(count_distinct(column(id_column)))
    )
    customer_counts = dict(collect_metadata(distinct_counts_df))
    row_counts = table.week_sizes
    surplus_pct = {
        week: 100 - 100 * customer_counts[week.version] / row_counts[week]
        for week in table.filled_weeks
    }
    load_changes = [
        (
            comparison.latest.day,
            name,
            table.column_types(comparison.latest)[name]
            != table.column_types(comparison.previous)[name],
            round(
                100 * row_counts[comparison.latest] / row_counts[comparison.previous]
                - 100,
                4,
            ),
            surplus_pct[comparison.latest] - surplus_pct[comparison.previous],
        )
        for comparison in comparisons
        for name in comparison.variables
    ]
    schema = "latest_week date, variable string, retyped boolean, row_change_pct double, surplus_diff double"
    return metadata_frame(table.spark, load_changes, schema)


def _weekly_crosstab_cells(
    table: FeatureTable, variables: Sequence[str], id_column: str
) -> DataFrame:
    """Compute the crosstab cells of uniquely identified customers for each ``latest_week`` and ``variable``."""
    weeks = table.filled_weeks
    position = col("position")
    snapshots_df = table.rows(weeks)
    current_transition = struct(position, "previous", "latest")
    exit_transition = struct(
        (position + 1).alias("position"),
        col("latest").alias("previous"),
        lit(None).alias("latest"),
    )
    transitions = when(
        col("following").isNull(), array(current_transition, exit_transition)
    ).otherwise(array(current_transition))
    timeline_df = build_timeline(
        snapshots_df, weeks, id_column, texts(snapshots_df, variables)
    ).select("id", inline(transitions))

    # Assign each update to the first snapshot committed at or after its event time.
    updates_df = read_input(table.spark, table.inputs, "feature_updates")
    updates_df = updates_df.withColumn(
        "just_before", timestamp_micros(unix_micros("event_ts") - 1)
    )
    updates_df = with_version_in_force(updates_df, "just_before", weeks).withColumn(
        "position", snapshot_position(weeks) + 1
    )
    feed_positions = [
        feed_position
        for (feed_position,) in collect_metadata(
            updates_df.select(position).dropna().distinct()
        )
    ]
    set_event_keys_df = (
        updates_df.filter("change_kind = 'set'")
        .select(col("customer_id").alias("id"), position)
        .distinct()
    )
    timeline_df = (
        timeline_df.filter(position.between(1, len(weeks) - 1))
        .join(
            net_changes(updates_df, variables, by=["position"]),
            ["id", "position"],
            "left",
        )
        .join(
            set_event_keys_df.withColumn("was_set", lit(True)),
            ["id", "position"],
            "left",
        )
    )

    update = get("sets", "slot")
    matches_feed = (
        when(col("latest").isNull(), col("deleted_at").isNotNull())
        .when(col("previous").isNull(), col("was_set").isNotNull())
        .otherwise(
            update.isNotNull()
            & (as_category(update.value) == as_category(get("latest", "slot")))
        )
    )
    labels = [
        nvl2(side, as_category(get(side, "slot")), lit(ABSENT)).alias(f"{side}_label")
        for side in SIDES
    ]
    feed_match_flag = when(
        position.isin(feed_positions), matches_feed.cast("bigint")
    ).alias("fed")
    counts_df = (
        value_pairs(
            timeline_df, week_at(weeks).alias("latest_week"), *labels, feed_match_flag
        )
        .groupBy("latest_week", "slot", "previous_label", "latest_label")
        .agg(count("*").alias("customers"), F.sum("fed").alias("fed"))
    )
    return replace_slot_with_variable(counts_df, variables)


def _compute_category_flows(crosstab_df: DataFrame) -> DataFrame:
    """Compute each category's weekly net flow of matched customers and the share of transitions confirmed by the feed."""
    matched_df = crosstab_df.filter(
        (col("previous_label") != ABSENT) & (col("latest_label") != ABSENT)
    )
    is_origin = col("end") == 0
    is_changed = is_distinct_from("previous_label", "latest_label")
    flows_df = materialize(
        matched_df.select(
            "*",
            posexplode(array("previous_label", "latest_label")).alias(
                "end", "category"
            ),
        )
        .groupBy(ALERT_KEY)
        .agg(
            sum_if(is_origin, "customers").alias("started"),
            sum_if(is_origin & ~is_changed, "customers").alias("kept"),
            (sum_if(~is_origin, "customers") - sum_if(is_origin, "customers")).alias(
                "gained"
            ),
            try_divide(
                sum_if(is_changed, "fed"), sum_if(is_changed, "customers")
            ).alias("announced_share"),
        )
    )
    variable_totals_df = flows_df.groupBy("latest_week", "variable").agg(
        F.sum("started").alias("traced"),
        sum_if(col("category") == NULL_CATEGORY, "gained").alias("null_gained"),
    )
    history_window = (
        Window.partitionBy(ALERT_KEY[1:])
        .orderBy("latest_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flows_df.join(broadcast(variable_totals_df), ["latest_week", "variable"])
        .withColumns(
            {
                "pct_moved": rounded_percentage("gained", "traced"),
                "null_pct_moved": rounded_percentage("null_gained", "traced"),
            }
        )
        .withColumn(
            "usual_pct_moved",
            F.round(
                percentile(F.abs("pct_moved"), 0.5).over(history_window),
                DRIFT_DECIMAL_PLACES,
            ),
        )
    )
