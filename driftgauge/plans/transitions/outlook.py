"""Share projections and significance tests based on this week's transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, greatest, lit

from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.markov import project_shares
from driftgauge.operators.moves import category_flows
from driftgauge.operators.permutation import simulate_null_shifts
from driftgauge.operators.tracing import category_pairs, count_transitions
from driftgauge.plans.views import traced_customers, variable_frame
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize


def transition_share_projection(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    horizons: Sequence[int] = (1, 4, 13, 52),
) -> DataFrame:
    """Project each feature's category shares, assuming this week's transition rates repeat every week."""
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    pairs_df = category_pairs(traced_customers(table, comparison, settings.id_column))
    return project_shares(count_transitions(pairs_df, comparison.variables), horizons)


def drift_permutation_test(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    trials: int = 600,
) -> DataFrame:
    """Test whether each feature's net shift among customers matched across both weeks is statistically significant.

    ``p_value`` is the fraction of trials with at least the observed shift, where a trial reverses each
    customer's transition with probability 0.5. The trials are seeded by the categories, so results are
    deterministic. 600 trials give a standard error of about 0.02.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    pairs_df = category_pairs(traced_customers(table, comparison, settings.id_column))
    transitions_df = materialize(
        count_transitions(
            pairs_df.filter(is_distinct_from("previous_value", "latest_value")),
            comparison.variables,
        )
    )

    net_gain = greatest(col("ended") - col("started"), lit(0))
    flows_by_variable = category_flows(transitions_df).groupBy("variable")
    observed_df = flows_by_variable.agg(
        F.sum("started").alias("changed"), F.sum(net_gain).alias("net_shift")
    )
    p_values_df = (
        simulate_null_shifts(transitions_df, trials)
        .join(broadcast(observed_df), "variable")
        .groupBy("variable", "changed", "net_shift")
        .agg(avg((col("shift") >= col("net_shift")).cast("double")).alias("p_value"))
    )
    no_change_defaults = {"changed": 0, "net_shift": 0, "p_value": 1.0}
    return (
        variable_frame(spark, comparison.variables)
        .join(p_values_df, "variable", "left")
        .fillna(no_change_defaults)
    )
