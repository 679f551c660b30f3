"""Reconciliation of the latest week's snapshot changes against the update feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, when

from driftgauge.functions.values import is_distinct_from
from driftgauge.operators.crosstab import value_pairs
from driftgauge.operators.feed import net_changes
from driftgauge.operators.unpivot import replace_slot_with_variable
from driftgauge.plans.views import traced_customers
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source, read_input

# Categorical features whose changes are expected to appear in the update feed.
ANNOUNCED_FEATURES = (
    "ind_age_band",
    "ind_occupation",
    "ind_employer",
    "ind_loyalty_tier",
    "ind_channel",
    "ind_engagement",
    "ind_payment_method",
    "ind_email_opt_in",
)


def update_reconciliation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    features: Sequence[str] = ANNOUNCED_FEATURES,
) -> DataFrame:
    """Reconcile the latest week's changes with the update feed to find unexplained changes and lost updates.

    A customer's last update between the two commits is classified as ``applied``, ``not_applied`` (the value
    did not change) or ``overridden``. Without an update, the value is ``unchanged`` or ``unexplained``.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings, features)
    event_ts = col("event_ts")
    updates = read_input(spark, source, "feature_updates").filter(
        (event_ts > lit(pair.previous.committed_at))
        & (event_ts <= lit(pair.latest.committed_at))
    )
    customers = traced_customers(table, pair, settings.id_column).join(
        net_changes(updates, features), "id", "left"
    )

    has_changed = is_distinct_from("previous_value", "latest_value")
    outcome = (
        when(
            col("update").isNull(),
            when(has_changed, "unexplained").otherwise("unchanged"),
        )
        .when(~is_distinct_from("update.value", "latest_value"), "applied")
        .when(has_changed, "overridden")
        .otherwise("not_applied")
    )
    counts = (
        value_pairs(customers, get("sets", "slot").alias("update"))
        .groupBy("slot", outcome.alias("outcome"))
        .agg(count("*").alias("customers"))
    )
    return replace_slot_with_variable(counts, features)
