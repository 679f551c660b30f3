"""Classify alerts as upstream faults using crosstab features and a model trained on resolved alerts.

An *alert* has a ``variable``, a ``category`` and a ``retyped`` flag. Its *cells* are the variable's
crosstab for that week: ``previous_label, latest_label, customers`` and ``fed``, the number of customers
whose transition is confirmed by the change feed (null if the feed was not retained).
"""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from driftgauge.functions.values import NULL_CATEGORY
from driftgauge.sources.scratch import materialize

ABSENT = "(absent)"
"""Label for customers missing from a snapshot."""

_MISSING_FEATURE_VALUE = -1.0
_VARIABLE_SLOTS = 32
_TRAINING_PARTITIONS = 8


def alert_evidence(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a feature array per alert as ``*keys, evidence``, from crosstab cells joined with the alert columns."""
    previous = col("previous_label")
    latest = col("latest_label")
    category = col("category")
    from_category = previous.eqNullSafe(category)
    to_category = latest.eqNullSafe(category)
    is_added = previous == ABSENT
    is_removed = latest == ABSENT
    affects_category = from_category != to_category
    is_changed = ~is_added & ~is_removed & (previous != latest)
    to_null = is_changed & (latest == NULL_CATEGORY)
    from_null = is_changed & (previous == NULL_CATEGORY)
    all_customers = lit(True)

    def customer_share(condition: Column, population: Column) -> Column:
        return try_divide(
            zeroifnull(_sum_cell_counts("customers", condition & population)),
            _sum_cell_counts("customers", population),
        )

    def feed_coverage(condition: Column) -> Column:
        return try_divide(
            _sum_cell_counts("fed", condition), _sum_cell_counts("customers", condition)
        )

    features = [
        first("retyped"),
        first(category == NULL_CATEGORY),
        *[
            customer_share(cond, all_customers)
            for cond in (
                from_category,
                to_category,
                is_added,
                is_removed,
                is_changed,
                to_null,
                from_null,
            )
        ],
        *[
            customer_share(cond, affects_category)
            for cond in (
                is_added,
                is_removed,
                to_null | from_null,
                is_changed & from_category,
                is_changed & to_category,
            )
        ],
        *[
            customer_share(affects_category, cond)
            for cond in (is_added, is_removed, is_changed, from_category, to_category)
        ],
        *[
            feed_coverage(cond)
            for cond in (
                affects_category,
                affects_category & is_changed,
                is_changed,
                is_added,
                is_removed,
            )
        ],
        try_divide(
            F.max(when(is_changed, col("customers"))),
            _sum_cell_counts("customers", is_changed),
        ),
        try_divide(
            F.max(when(is_added | is_removed, col("customers"))),
            _sum_cell_counts("customers", is_added | is_removed),
        ),
        # Some variables never appear in the feed, so include the hashed variable name as a feature.
        first(pmod(xxhash64("variable"), lit(_VARIABLE_SLOTS))),
    ]
    imputed_features = [
        coalesce(feature.cast("double"), lit(_MISSING_FEATURE_VALUE))
        for feature in features
    ]
    return cells_df.groupBy(*keys).agg(array(imputed_features).alias("evidence"))


def with_fault_probability(alerts_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Add ``p_fault`` using a random forest trained on the ``evidence, is_fault`` rows of ``labeled_df``.

    Defaults to 0.5 if there is no training data. Training rows are sorted so that results are reproducible.
    """
    training_df = labeled_df.select(
        "evidence", col("is_fault").cast("double").alias("label")
    )
    training_df = training_df.repartition(
        _TRAINING_PARTITIONS, "evidence"
    ).sortWithinPartitions("evidence", "label")
    training_df = materialize(
        training_df.withColumn("features", array_to_vector("evidence"))
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return alerts_df.withColumn(
            "p_fault", lit(0.5 if max_label is None else max_label)
        )
    model = RandomForestClassifier(
        numTrees=60, maxDepth=8, minInstancesPerNode=3, seed=0
    ).fit(training_df)
    predictions_df = model.transform(
        alerts_df.withColumn("features", array_to_vector("evidence"))
    )
    return predictions_df.select(
        *alerts_df.columns, vector_to_array("probability")[1].alias("p_fault")
    )


def _sum_cell_counts(count_column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(count_column)))
