"""Offer response analysis using point-in-time feature values."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit

from driftgauge.functions.clock import utc_week
from driftgauge.functions.values import as_category
from driftgauge.operators.asof import with_version_in_force
from driftgauge.operators.joins import bloom_prefilter, lookup_join, measure_frame
from driftgauge.operators.naive_bayes import NaiveBayes
from driftgauge.operators.scoring import prediction_quality
from driftgauge.operators.tracing import single_rows
from driftgauge.operators.unpivot import cells, replace_slot_with_variable, texts
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.campaigns import contacts
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import collect_metadata, metadata_frame
from driftgauge.sources.outputs import publish
from driftgauge.sources.scratch import materialize

# Input features and training cutoff for the response model.
RESPONSE_INPUTS = (
    "ind_engagement",
    "ind_loyalty_tier",
    "ind_channel",
    "ind_email_opt_in",
    "hh_income_band",
    "hh_ownership",
)
TRAINING_END = datetime(2025, 3, 3, tzinfo=UTC)


def response_rate_by_category(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each category's weekly response rate with its rate over all prior weeks to detect concept drift."""
    table = open_feature_table(spark, source)
    variables = table.monitored(settings.rules)
    customer_counts = (
        _labelled_contacts(table)
        .groupBy("id", VERSION, "week")
        .agg(count("*").alias("contacts"), count_if("responded").alias("responses"))
    )
    customer_features = _join_features(
        customer_counts, table, variables, settings.id_column
    )
    counts_by_version = (
        cells(customer_features, "values", VERSION, "week", "contacts", "responses")
        .groupBy(VERSION, "week", "slot", as_category("value").alias("category"))
        .agg(F.sum("contacts").alias("contacts"), F.sum("responses").alias("responses"))
    )
    monitored_variables = metadata_frame(
        spark,
        [
            (commit.version, name)
            for commit in table.commits
            for name in table.monitored(settings.rules, [commit])
        ],
        f"{VERSION} bigint, variable string",
    )
    prior_weeks = (
        Window.partitionBy("variable", "category")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        replace_slot_with_variable(counts_by_version, variables)
        .join(broadcast(monitored_variables), [VERSION, "variable"])
        .groupBy("week", "variable", "category")
        .agg(F.sum("contacts").alias("contacts"), F.sum("responses").alias("responses"))
        .withColumn("response_rate", col("responses") / col("contacts"))
        .withColumn(
            "earlier_rate",
            F.sum("responses").over(prior_weeks) / F.sum("contacts").over(prior_weeks),
        )
    )


def response_model_decay(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    inputs: Sequence[str] = RESPONSE_INPUTS,
    training_end: datetime = TRAINING_END,
    quality_table: str | None = None,
) -> DataFrame:
    """Train a response model on the contacts before ``training_end`` and score all later ones.

    Writes each later week's Brier score and AUC to ``quality_table`` to track degradation from input
    drift. To avoid leakage, training uses no labels or feature versions from after the cutoff.
    """
    table = open_feature_table(spark, source)
    labelled_contacts = materialize(_labelled_contacts(table))
    is_training = col("contacted_at") < lit(training_end)
    responded = col("responded")
    customer_counts = labelled_contacts.groupBy("id", VERSION).agg(
        count_if(is_training & responded).alias("positives"),
        count_if(is_training & ~responded).alias("negatives"),
        bool_or(~is_training).alias("to_score"),
    )
    customer_features = materialize(
        _join_features(customer_counts, table, inputs, settings.id_column)
    )

    model = NaiveBayes(
        customer_features.filter(col("positives") + col("negatives") > 0)
    )
    predictions = measure_frame(
        model.predict(customer_features.filter("to_score"), "id", VERSION)
    )
    scored_contacts = lookup_join(
        labelled_contacts.filter(~is_training), predictions, ["id", VERSION]
    ).select(
        "contact_id", VERSION, "week", responded, col("probability").alias("p_response")
    )
    publish(
        prediction_quality(scored_contacts, ["week"], "p_response", "responded"),
        quality_table,
        "weekly_quality",
    )
    return scored_contacts


def _labelled_contacts(table: FeatureTable) -> DataFrame:
    """Return contacts with a customer ``id`` and a known response, adding their ``week`` and as-of table version."""
    valid_contacts = contacts(
        table.spark, table.inputs, "customer_id", "contacted_at", "responded"
    ).dropna()
    return (
        with_version_in_force(valid_contacts, "contacted_at", table.commits)
        .filter(col(VERSION).isNotNull())
        .withColumnRenamed("customer_id", "id")
        .withColumn("week", utc_week("contacted_at"))
    )


def _join_features(
    customer_counts: DataFrame,
    table: FeatureTable,
    variables: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Join feature ``values`` on customer ID and version, dropping customers without exactly one matching row.

    Only referenced versions are read, and a Bloom filter drops nearly all rows without a contact before the shuffle.
    """
    sized_counts = measure_frame(customer_counts)
    referenced_versions = collect_metadata(
        sized_counts.frame.select(VERSION).distinct()
    )
    features = table.rows(
        [table.version(version) for (version,) in referenced_versions]
    )
    features = bloom_prefilter(
        features, sized_counts, {id_column: "id", VERSION: VERSION}
    )
    return sized_counts.frame.join(
        single_rows(features, id_column, texts(features, variables), VERSION),
        ["id", VERSION],
    )
