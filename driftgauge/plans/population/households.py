"""Connected components of households linked by reassigned customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from driftgauge.functions.values import column
from driftgauge.operators.components import linked_groups
from driftgauge.operators.joins import lookup_join, measure_frame
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize


def household_link_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group households that share a customer in any version, directly or transitively.

    Each group is identified by its lowest household id. Large groups mean that reassignment makes
    household-level comparisons between versions less reliable.
    """
    rows = open_feature_table(spark, source).rows()
    edges = rows.select(
        column(settings.id_column).alias("key"),
        column(settings.household_column).alias("node"),
    )
    memberships = materialize(edges.dropna().distinct())

    # Count each customer only in their lowest household, so a group's distinct count can be computed as a sum.
    primary_memberships = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("node"))
        .withColumn("is_home", lit(True))
    )
    households = materialize(
        memberships.withColumn("is_home", lit(False))
        .unionByName(primary_memberships)
        .groupBy("node")
        .agg(
            count_if(~col("is_home")).alias("own_customers"),
            count_if("is_home").alias("at_home"),
        )
        .join(linked_groups(memberships), "node", "left")
    )
    component_sizes = measure_frame(
        households.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(count("*").alias("households"), F.sum("at_home").alias("customers"))
    )
    return lookup_join(households, component_sizes, ["component"], "left").select(
        col("node").alias(settings.household_column),
        coalesce("component", "node").alias("group_id"),
        coalesce("households", lit(1)).alias("group_households"),
        coalesce("customers", "own_customers").alias("group_customers"),
        "own_customers",
    )
