"""Root cause analysis of the latest week's changes: drift decomposition, co-changing features and affected slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, when

from driftgauge.functions.shares import sum_if
from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.drift import side_counts
from driftgauge.operators.moves import category_flows
from driftgauge.operators.slices import greedy_slice_search
from driftgauge.operators.tracing import (
    category_pairs,
    changed_slots,
    count_transitions,
    pair_ids,
    match_unique_ids,
)
from driftgauge.operators.unpivot import category_array, texts, variable_at
from driftgauge.plans.views import traced_customers
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.scratch import materialize


def drift_decomposition(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each category's change into customers who arrived, departed, moved in and moved out.

    This distinguishes a population shift from a reclassification. ``untraced_diff`` is the residual: the change
    among rows with a null or duplicate id.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    sides = table.sides(pair)
    count_columns = ["rows_previous", "rows_latest"]
    unique_customers = pair_ids(
        sides, settings.id_column, texts(sides, pair.variables)
    ).filter(greatest(*count_columns) == 1)
    flows = category_flows(
        count_transitions(
            category_pairs(unique_customers, *count_columns), pair.variables
        ),
        by=count_columns,
    )

    was_present = col("rows_previous") == 1
    is_present = col("rows_latest") == 1
    is_retained = was_present & is_present
    explained_diff = (
        col("arrived") - col("departed") + col("moved_in") - col("moved_out")
    )
    return (
        flows.unionByName(side_counts(sides, pair.variables), allowMissingColumns=True)
        .groupBy("variable", "category")
        .agg(
            F.sum("freq_previous").alias("freq_previous"),
            F.sum("freq_latest").alias("freq_latest"),
            sum_if(~was_present, "ended").alias("arrived"),
            sum_if(~is_present, "started").alias("departed"),
            (sum_if(is_retained, "ended") - sum_if(is_retained, "kept")).alias(
                "moved_in"
            ),
            (sum_if(is_retained, "started") - sum_if(is_retained, "kept")).alias(
                "moved_out"
            ),
        )
        # A customer absent from one snapshot maps to the null category, which may not occur in any actual row.
        .filter(col("freq_latest").isNotNull())
        .withColumn(
            "untraced_diff", col("freq_latest") - col("freq_previous") - explained_diff
        )
    )


def co_changing_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find features that changed for the same customers in the latest week, which suggests a common cause.

    Customers are pre-aggregated by their set of changed features, so pairs are generated once per set.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    customers = traced_customers(table, pair, settings.id_column)
    change_patterns = materialize(
        customers.groupBy(changed_slots().alias("slots")).agg(
            count("*").alias("customers")
        )
    )
    total_customers = change_patterns.agg(F.sum("customers")).scalar()

    # A variable paired with itself gives the total number of customers for whom it changed.
    marginal_count = F.max(
        when(~is_distinct_from("variable_a", "variable_b"), col("changed_both"))
    )
    changed_both = col("changed_both")
    changed_a = col("changed_a")
    changed_b = col("changed_b")
    return (
        change_patterns.withColumn("a", explode("slots"))
        .withColumn("b", explode("slots"))
        .groupBy(
            *[
                variable_at(pair.variables, suffix).alias(f"variable_{suffix}")
                for suffix in "ab"
            ]
        )
        .agg(F.sum("customers").alias("changed_both"))
        .withColumns(
            {
                f"changed_{suffix}": marginal_count.over(
                    Window.partitionBy(f"variable_{suffix}")
                )
                for suffix in "ab"
            }
        )
        .filter(col("variable_a") < col("variable_b"))
        .select(
            "variable_a",
            "variable_b",
            changed_a,
            changed_b,
            changed_both,
            (changed_both / (changed_a + changed_b - changed_both)).alias("jaccard"),
            (
                changed_both.cast("double")
                * total_customers
                / (changed_a.cast("double") * changed_b)
            ).alias("lift"),
        )
    )


def drift_root_cause_slices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_changed_pct: float = 5,
    max_steps: int = 3,
    further_columns: Sequence[str] = ("source_system",),
) -> DataFrame:
    """For each feature with a high change rate, find the customer slice in which the changes are concentrated.

    Each step greedily adds a predicate on the previous value of a monitored column or one of
    ``further_columns``, maximising the slice's changes in excess of those expected for its size.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    columns = tuple(sorted({*pair.variables, *further_columns}))
    sides = table.sides(pair)
    matched = match_unique_ids(
        sides, settings.id_column, category_array(sides, columns)
    )
    customers = materialize(
        matched.select(
            col("previous").alias("values"), changed_slots().alias("changed")
        )
    )

    total_customers = customers.count()
    change_counts = collect_metadata(
        customers.select(explode("changed").alias("slot")).groupBy("slot").count()
    )
    targets = {
        slot: change_count
        for slot, change_count in change_counts
        if columns[slot] in pair.variables
        and change_count * 100 > total_customers * min_changed_pct
    }
    return metadata_frame(
        spark,
        [
            (
                columns[step.target],
                step.number,
                columns[step.slot],
                step.category,
                step.customers,
                step.changed,
            )
            for step in greedy_slice_search(
                customers, total_customers, targets, max_steps
            )
        ],
        "target string, step int, slice_column string, slice_category string, customers bigint, changed bigint",
    )
