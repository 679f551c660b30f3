"""Multivariate drift: changes in joint distributions that per-feature shares cannot detect."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from driftgauge.operators.association import association_shift, joint_counts
from driftgauge.operators.naive_bayes import NaiveBayes
from driftgauge.operators.scoring import prediction_quality
from driftgauge.operators.tracing import single_rows
from driftgauge.operators.unpivot import replace_slot_with_variable, texts
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.outputs import publish
from driftgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

ASSOCIATION_DECIMALS = 6


def feature_association_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of categorical features whose association changed, even if their marginals are stable.

    Returns Cramer's V for each week and the total variation distance between the two joint distributions.
    """
    table = open_feature_table(spark, source)
    scope = Scope(table, settings)
    metrics = association_shift(
        joint_counts(table.sides(scope.pair), scope.categorical)
    )
    return metrics.withColumns(
        {
            name: F.round(name, ASSOCIATION_DECIMALS)
            for name in ("v_previous", "v_latest", "joint_shift")
        }
    )


def snapshot_classifier_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    hold_out_every: int = 5,
    ranking_table: str | None = None,
) -> DataFrame:
    """Detect multivariate drift by training a classifier to distinguish this week's rows from last week's.

    Returns each customer row's probability of belonging to the latest snapshot. IDs divisible by
    ``hold_out_every`` form the holdout set, whose ROC AUC is the drift score: 0.5 means that the
    weeks are indistinguishable. The score is logged and written to ``ranking_table`` together with
    the variables ranked by model weight.
    """
    table = open_feature_table(spark, source)
    pair = table.weekly_pair(settings)
    snapshot_rows = table.sides(pair)
    customers = materialize(
        single_rows(
            snapshot_rows,
            settings.id_column,
            texts(snapshot_rows, pair.variables),
            "on_latest",
        )
    )
    is_holdout = col("id") % hold_out_every == 0
    is_latest = col("on_latest")

    labels = {"positives": is_latest.cast("int"), "negatives": (~is_latest).cast("int")}
    model = NaiveBayes(customers.filter(~is_holdout).withColumns(labels))
    predictions = materialize(model.predict(customers, "id", "on_latest"))

    week_column = {"week": lit(pair.latest.day)}
    metrics = prediction_quality(
        predictions.filter(is_holdout).withColumns(week_column),
        ["week"],
        "probability",
        "on_latest",
    ).first()
    drift_score = metrics.auc if metrics else None
    log.info(
        "Held-out area under the ROC curve for the week of %s: %s",
        pair.latest.day,
        drift_score,
    )
    rank_window = Window.partitionBy("week").orderBy(desc("weight"), "variable")
    ranking = (
        replace_slot_with_variable(model.variable_weights(), pair.variables)
        .withColumns(week_column | {"drift_score": lit(drift_score).cast("double")})
        .withColumn("place", row_number().over(rank_window))
    )
    publish(ranking, ranking_table, "variable_ranking")

    return predictions.select(
        when(is_latest, "latest").otherwise("previous").alias("side"),
        col("id").alias(settings.id_column),
        is_holdout.alias("held_out"),
        col("probability").alias("p_latest"),
    )
