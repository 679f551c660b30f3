"""A naive Bayes classifier for categorical variables of any cardinality.

Training is one aggregation, and the model is a table. MLlib's version indexes every category in an
in-memory model, which does not scale to free-text variables.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, posexplode_outer, xxhash64, zeroifnull

from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.operators.unpivot import cells

SMOOTHING_ROWS = 2.0
"""Pseudocount that smooths each value's positive rate towards the overall rate."""

_FIXED_POINT_SCALE = 1e9
"""Evidence is summed as fixed-point integers, so that scores do not depend on summation order."""


class NaiveBayes:
    """A classifier trained on rows of ``values`` (strings in slot order) with ``positives`` and ``negatives`` counts."""

    def __init__(self, training_df: DataFrame):
        totals = training_df.agg(
            zeroifnull(F.sum("positives")), zeroifnull(F.sum("negatives"))
        ).first()
        total_positives = totals[0] + 0.5
        total_negatives = totals[1] + 0.5
        base_rate = total_positives / (total_positives + total_negatives)
        self._prior_log_odds = math.log(total_positives / total_negatives)

        positives = F.sum("positives")
        negatives = F.sum("negatives")
        odds = (positives + SMOOTHING_ROWS * base_rate) / (
            negatives + SMOOTHING_ROWS * (1 - base_rate)
        )
        self._model = measure_frame(
            cells(training_df, "values", "positives", "negatives")
            .groupBy("slot", _feature_hash())
            .agg(
                ((log(odds) - self._prior_log_odds) * _FIXED_POINT_SCALE)
                .cast("bigint")
                .alias("evidence"),
                (positives / total_positives - negatives / total_negatives).alias(
                    "share_gap"
                ),
            )
        )

    def predict(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return ``*keys, probability`` for rows uniquely identified by the keys. Values unseen in training are ignored."""
        tokens_df = df.select(
            *keys, posexplode_outer("values").alias("slot", "value")
        ).select(*keys, _feature_hash())
        log_odds = (
            zeroifnull(F.sum("evidence")) / _FIXED_POINT_SCALE + self._prior_log_odds
        )
        evidence_df = lookup_join(tokens_df, self._model, ["token"], "left")
        return evidence_df.groupBy(*keys).agg(
            (1 / (1 + exp(-log_odds))).alias("probability")
        )

    def variable_weights(self) -> DataFrame:
        """Return ``slot, weight``: each variable's contribution to the mean log-odds of positives minus negatives."""
        weight = F.sum(col("share_gap") * col("evidence")) / _FIXED_POINT_SCALE
        return self._model.frame.groupBy("slot").agg(weight.alias("weight"))


def _feature_hash() -> Column:
    return xxhash64("slot", "value").alias("token")
