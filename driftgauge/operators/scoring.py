"""Evaluation metrics for predicted probabilities against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from driftgauge.operators.ranks import Distribution


def prediction_quality(
    df: DataFrame, by: Sequence[str], score_column: str, label_column: str
) -> DataFrame:
    """Return ``*by, rows, mean_score, labelled, positive_rate, brier, auc`` for a score and a boolean label.

    The last three use only labelled rows. ``auc`` is the exact fraction of (positive, negative)
    pairs that the score ranks correctly, with ties counting half. It is computed from cumulative
    counts per distinct score, which avoids enumerating the pairs.
    """
    score_counts_df = df.groupBy(*by, col(score_column).alias("value")).agg(
        count("*").alias("rows"),
        count_if(col(label_column)).alias("positives"),
        count_if(~col(label_column)).alias("negatives"),
    )
    score = col("value")
    positives = col("positives")
    negatives = col("negatives")
    labelled_count = F.sum(positives + negatives)
    squared_error = F.sum(
        positives * (1 - score) * (1 - score) + negatives * score * score
    )
    concordant_pairs = F.sum(positives * (col("negatives_upto") - negatives / 2))
    return (
        Distribution(score_counts_df, by, weights=["negatives"])
        .cumulative()
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum(score * col("rows")) / F.sum("rows")).alias("mean_score"),
            labelled_count.alias("labelled"),
            try_divide(F.sum(positives), labelled_count).alias("positive_rate"),
            try_divide(squared_error, labelled_count).alias("brier"),
            try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )
