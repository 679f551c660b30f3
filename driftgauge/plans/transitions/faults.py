"""Detection of customer transition patterns that indicate an upstream fault."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from driftgauge.functions.shares import (
    rounded_percentage,
    percentage_point_change,
    widen_count,
)
from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.operators.moves import compare_with_earlier_weeks, category_flows
from driftgauge.operators.unpivot import replace_slot_with_variable
from driftgauge.plans.views import customer_timeline, count_weekly_transitions
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame
from driftgauge.sources.scratch import materialize

KAPPA_DECIMALS = 8


def mass_reclassification_alerts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_customers: int = 10,
) -> DataFrame:
    """Alert on category transitions that are far more frequent in the latest week than in earlier weeks.

    Rates are percentages of the customers who started in ``from_category``. A transition is reported
    when its rate exceeds the historical baseline by more than the threshold.
    """
    table = open_feature_table(spark, source)
    transitions_df = compare_with_earlier_weeks(
        count_weekly_transitions(table, settings),
        col("comparison") == len(table.weeks) - 2,
    )
    latest_pct = rounded_percentage("made_now", "started_now")
    baseline_pct = zeroifnull(rounded_percentage("made_before", "started_before"))
    return (
        transitions_df.filter(
            is_distinct_from("previous_value", "latest_value")
            & (col("made_now") >= min_customers)
        )
        .select(
            "variable",
            col("previous_value").alias("from_category"),
            col("latest_value").alias("to_category"),
            col("made_now").alias("customers"),
            latest_pct.alias("pct_now"),
            baseline_pct.alias("pct_usual"),
            percentage_point_change(latest_pct, baseline_pct).alias("excess"),
        )
        .filter(col("excess") > settings.threshold)
    )


def category_renames(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_customers: int = 10,
    min_agreement_pct: int = 90,
) -> DataFrame:
    """Infer the old-to-new mapping when categories were renamed, retyped or swapped upstream.

    A mapping must cover ``min_agreement_pct`` of the customers for both its old and its new value. Its kind is
    ``swapped`` if the reverse also holds, ``renamed`` if the old value no longer occurs, and otherwise ``remapped``.
    """
    table = open_feature_table(spark, source)
    group_keys = ["latest_week", "variable"]
    transitions_df = count_weekly_transitions(
        table, settings, unpack=value_pairs
    ).dropna(subset=["previous_value", "latest_value"])
    transitions_df = materialize(
        transitions_df.select(
            *group_keys, "previous_value", "latest_value", "customers"
        )
    )
    flows_df = category_flows(transitions_df, by=["latest_week"]).drop("kept")
    category_counts = measure_frame(
        flows_df.filter(greatest("started", "ended") >= min_customers)
    )

    mappings_df = transitions_df.toDF(
        *group_keys, "old_value", "new_value", "customers"
    ).filter(
        is_distinct_from("old_value", "new_value") & (col("customers") >= min_customers)
    )
    for side in ("old", "new"):
        with_counts_df = lookup_join(
            mappings_df.withColumn("category", col(f"{side}_value")),
            category_counts,
            [*group_keys, "category"],
        )
        mappings_df = with_counts_df.withColumnsRenamed(
            {"started": f"had_{side}", "ended": f"have_{side}"}
        )

    unordered_pair_window = Window.partitionBy(
        *group_keys, sort_array(array("old_value", "new_value"))
    )
    kind = when(count("*").over(unordered_pair_window) == 2, "swapped").when(
        col("have_old") == 0, "renamed"
    )
    valid_mappings_df = mappings_df.filter(
        col("customers") * 100 >= greatest("had_old", "have_new") * min_agreement_pct
    )
    return valid_mappings_df.select(
        *group_keys,
        "old_value",
        "new_value",
        "customers",
        kind.otherwise("remapped").alias("kind"),
    )


def feature_stability(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lively_rate: float = 0.05,
) -> DataFrame:
    """Measure each feature's week-over-week stability as a change rate and Cohen's kappa.

    A feature is ``frozen`` when no customer's value changed although its historical change rate exceeds ``lively_rate``.
    """
    flows_df = category_flows(
        count_weekly_transitions(open_feature_table(spark, source), settings),
        by=["latest_week"],
    )
    weekly_df = flows_df.groupBy("latest_week", "variable").agg(
        F.sum("started").alias("customers"),
        F.sum(col("started") - col("kept")).alias("changed"),
        F.sum(widen_count("started") * widen_count("ended")).alias("chance_agreements"),
    )
    # Kappa = 1 - observed / expected disagreement, with both rates scaled by the squared customer count.
    observed = (widen_count("changed") * widen_count("customers")).cast("double")
    expected = (
        widen_count("customers") * widen_count("customers") - col("chance_agreements")
    ).cast("double")
    history_window = (
        Window.partitionBy("variable")
        .orderBy("latest_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_rate = coalesce(
        F.sum("changed").over(history_window) / F.sum("customers").over(history_window),
        lit(0),
    )
    return weekly_df.select(
        "latest_week",
        "variable",
        "customers",
        "changed",
        (col("changed") / col("customers")).alias("change_rate"),
        F.round(1 - try_divide(observed, expected), KAPPA_DECIMALS).alias("kappa"),
        ((col("changed") == 0) & (baseline_rate > lively_rate)).alias("frozen"),
    )


def value_flip_flops(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count values that change in one week and revert in the next, which indicates a transient fault."""
    table = open_feature_table(spark, source)
    weeks = table.weeks
    week_variables = [
        (position, weeks[position].day, name)
        for position in range(1, len(weeks) - 1)
        for name in table.monitored(settings.rules, weeks[position - 1 : position + 2])
    ]
    variables = list(dict.fromkeys(name for *_, name in week_variables))
    three_week_df = customer_timeline(table, variables, settings.id_column).dropna(
        subset=["previous", "following"]
    )

    is_changed = is_distinct_from("previous_value", "latest_value")
    is_reverted = is_changed & ~is_distinct_from("previous_value", "following_value")
    counts_df = (
        value_pairs(
            three_week_df, "position", get("following", "slot").alias("following_value")
        )
        .groupBy("position", "slot")
        .agg(
            count("*").alias("customers"),
            count_if(is_changed).alias("changed"),
            count_if(is_reverted).alias("flipped_back"),
            count_if(is_reverted & col("latest_value").isNull()).alias("via_null"),
        )
    )
    middle_weeks_df = metadata_frame(
        spark, week_variables, "position int, week date, variable string"
    )
    return (
        replace_slot_with_variable(counts_df, variables)
        .join(broadcast(middle_weeks_df), ["position", "variable"])
        .select("week", "variable", "customers", "changed", "flipped_back", "via_null")
        .withColumn("flip_rate", try_divide("flipped_back", "changed"))
    )
