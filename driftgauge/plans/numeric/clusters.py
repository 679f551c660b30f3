"""K-means clustering of customers on raw values and scores."""

import math
from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    max_by,
    stddev_pop,
    struct,
    when,
)

from driftgauge.functions.values import finite_sql
from driftgauge.operators.drift import side_frequencies
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata, metadata_frame

# Maps the output column of each centroid coordinate to its source feature.
CLUSTER_FEATURES = {
    "c_property": "hh_property_value",
    "c_affluence": "hh_affluence_scr",
    "c_spend": "ind_spend_value",
    "c_churn": "ind_churn_scr",
}

TOLERANCE = 0.05
"""A centroid has converged when it is within this many standard deviations of its cluster's mean."""

SAME_POINT_EPSILON = 1e-18
"""Squared distances up to this value are treated as floating-point error."""

MAX_ADJUSTMENTS = 100


def customer_cluster_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    axes: Mapping[str, str] = CLUSTER_FEATURES,
    clusters: int = 8,
) -> DataFrame:
    """Fit k-means on the previous week's values and scores, and count both weeks' rows per cluster.

    Uses rows that are finite on all axes, standardised by the previous week's means and standard deviations.
    Returns fewer clusters than requested only if the previous week has too few distinct points.
    """
    table = open_feature_table(spark, source)
    coordinates = [
        expr(finite_sql(feature)).alias(axis) for axis, feature in axes.items()
    ]
    rows = (
        table.sides(table.weekly_pair(settings, axes.values()))
        .select("on_latest", *coordinates)
        .dropna()
    )
    moments = [struct(avg(axis), stddev_pop(axis)) for axis in axes]
    previous_count, *scaling_stats = (
        rows.filter("NOT on_latest").agg(count("*"), *moments).first()
    )

    cluster_rows = []
    if previous_count:
        points = rows.withColumns(
            {
                axis: (col(axis) - mean) / (stddev or 1.0)
                for axis, (mean, stddev) in zip(axes, scaling_stats)
            }
        )
        training = points.filter("NOT on_latest").select(
            array_to_vector(array(*axes)).alias("features")
        )
        model = KMeans(k=clusters, tol=TOLERANCE / 2, seed=1).fit(training)
        cluster_rows = _refine_centroids(
            points,
            list(axes),
            [centroid.tolist() for centroid in model.clusterCenters()],
            clusters,
        )
    schema_fields = [
        "cluster_no int",
        *[f"{axis} double" for axis in axes],
        "freq_previous bigint",
        "freq_latest bigint",
    ]
    return metadata_frame(spark, cluster_rows, ", ".join(schema_fields))


def _refine_centroids(
    points: DataFrame, axes: list[str], centroids: list[list[float]], k: int
) -> list[tuple]:
    """Refine the centroids until they converge, and return each with its row counts.

    K-means may stop with an unconverged centroid, an empty cluster or fewer than ``k`` centroids.
    """
    for _ in range(MAX_ADJUSTMENTS):
        centroids = sorted(centroids)
        clusters = [
            cluster
            for cluster in _assign_to_centroids(points, axes, centroids)
            if cluster.freq_previous
        ]
        widest_cluster = max(clusters, key=lambda cluster: cluster.reach)
        should_split = len(clusters) < k and widest_cluster.reach > SAME_POINT_EPSILON
        converged = all(
            math.dist(centroids[cluster.number - 1], cluster.mean) <= TOLERANCE
            for cluster in clusters
        )
        if converged and len(clusters) == len(centroids) and not should_split:
            return [
                (
                    row.number,
                    *centroids[row.number - 1],
                    row.freq_previous,
                    row.freq_latest,
                )
                for row in clusters
            ]
        centroids = [cluster.mean for cluster in clusters] + (
            [widest_cluster.farthest] if should_split else []
        )
    raise RuntimeError(
        f"The cluster centres did not settle in {MAX_ADJUSTMENTS} steps."
    )


def _assign_to_centroids(
    points: DataFrame, axes: list[str], centroids: list[list[float]]
) -> list[Row]:
    """Assign each point to its nearest centroid and collect per-cluster statistics.

    Row counts cover both weeks. The mean, the farthest point and its squared distance (``reach``)
    use only the previous week's rows.
    """
    squared_distances = array(
        [
            sum(
                (col(axis) - coord) * (col(axis) - coord)
                for axis, coord in zip(axes, centroid)
            )
            for centroid in centroids
        ]
    )
    min_distance = array_min("distances")
    is_previous = ~col("on_latest")
    return collect_metadata(
        points.withColumn("distances", squared_distances)
        .groupBy(array_position("distances", min_distance).alias("number"))
        .agg(
            *side_frequencies(),
            array([avg(when(is_previous, col(axis))) for axis in axes]).alias("mean"),
            array(
                [max_by(axis, when(is_previous, min_distance)) for axis in axes]
            ).alias("farthest"),
            F.max(when(is_previous, min_distance)).alias("reach"),
        )
    )
