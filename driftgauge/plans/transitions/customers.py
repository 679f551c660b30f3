"""Customer-level drill-down into changes between snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from driftgauge.errors import MissingSnapshotError
from driftgauge.functions.values import as_category, is_distinct_from
from driftgauge.operators.crosstab import CELL_COLUMNS, value_pairs
from driftgauge.operators.joins import join_null_safe, lookup_join, measure_frame
from driftgauge.operators.moves import MOVE_COLUMNS, compare_with_earlier_weeks
from driftgauge.operators.sides import snapshot_position
from driftgauge.operators.spells import extend_spells, find_spells, roll_back_last_week
from driftgauge.operators.tracing import (
    category_pairs,
    changed_slots,
    count_transitions,
    pair_ids,
    match_unique_ids,
)
from driftgauge.operators.unpivot import (
    cells,
    replace_slot_with_variable,
    texts,
    variable_at,
)
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import customer_timeline, traced_customers
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize, scratch_folder
from driftgauge.sources.tables import Table, open_table

# Validity intervals are partitioned by end week. Those the next run may still update go in the "recent" partition.
_ENDED_PARTITION_FIELD = StructField("ended", StringType())
_RECENT = "recent"


def snapshot_row_diff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customers who were added, removed or changed this week, with the features that changed.

    A customer with multiple rows in either snapshot is marked ``ambiguous``.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    snapshots_df = table.sides(comparison)
    variables = sorted(comparison.variables)
    status = (
        when(col("rows_previous") == 0, "added")
        .when(col("rows_latest") == 0, "removed")
        .when(greatest("rows_previous", "rows_latest") > 1, "ambiguous")
        .when(is_distinct_from("previous", "latest"), "changed")
    )
    changed_variables = transform(
        changed_slots(), lambda slot: variable_at(variables, slot)
    )
    return (
        pair_ids(snapshots_df, settings.id_column, texts(snapshots_df, variables))
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .withColumn("changes", when(col("status") == "changed", changed_variables))
        .select(
            col("id").alias(settings.id_column),
            "status",
            "rows_previous",
            "rows_latest",
            array_size("changes").alias("changed_count"),
            array_join("changes", ",").alias("changed_variables"),
        )
    )


def transition_examples(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    examples: int = 5,
) -> DataFrame:
    """Sample example customers for each transition between two values of a categorical column.

    Selecting the lowest hashes makes the sample deterministic, and each task shuffles only its local top N.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings, Scope(table, settings).categorical)
    changed_df = value_pairs(
        traced_customers(table, comparison, settings.id_column), "id"
    ).filter(is_distinct_from("previous_value", "latest_value"))
    sample_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        xxhash64("id", "slot"), "id"
    )
    sampled_df = changed_df.withColumn(
        "example_no", row_number().over(sample_window)
    ).filter(col("example_no") <= examples)
    counts_df = changed_df.groupBy(*CELL_COLUMNS).agg(count("*").alias("customers"))
    return replace_slot_with_variable(
        join_null_safe(sampled_df, counts_df, CELL_COLUMNS), comparison.variables
    ).select(
        *MOVE_COLUMNS, "example_no", "customers", col("id").alias(settings.id_column)
    )


def value_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    spells_table: str | None = None,
) -> DataFrame:
    """Collapse the weekly snapshots into validity intervals (SCD Type 2) per customer and feature value.

    ``valid_to`` is the first week after the interval, or null while it is open. A week in which the
    customer is missing or duplicated closes all their intervals.

    The intervals are persisted in ``spells_table``, so the history is retained after older snapshots
    expire. Incremental runs reprocess the last processed week, in case that Monday was reloaded.
    Intervals that ended before that week are never reprocessed or rewritten.
    """
    table = open_feature_table(spark, source)
    history_table = open_table(
        spark,
        spells_table or scratch_folder(spark, "value_spells"),
        _ENDED_PARTITION_FIELD,
    )
    watermark = _last_covered_week(history_table)
    is_recent = col(_ENDED_PARTITION_FIELD.name) == _RECENT
    weeks = [week for week in table.weeks if not watermark or week.day >= watermark]
    if watermark and watermark not in [week.day for week in weeks]:
        raise MissingSnapshotError(
            f"The value history goes on from {watermark}, a week that the log lacks."
        )

    intervals_df = find_spells(
        table.rows(weeks),
        weeks,
        settings.id_column,
        table.monitored(settings.rules, weeks),
    )
    if watermark:
        recent_df = (
            history_table.read()
            .filter(is_recent)
            .withColumnRenamed(settings.id_column, "id")
            .select(intervals_df.columns)
        )
        intervals_df = extend_spells(
            roll_back_last_week(recent_df, watermark), intervals_df, watermark
        )
    as_of = lit(weeks[-1].day if weeks else None).cast("date")
    partition_value = when(
        col("valid_to") < as_of, col("valid_to").cast("string")
    ).otherwise(_RECENT)
    intervals_df = intervals_df.withColumnRenamed("id", settings.id_column).withColumns(
        {"as_of": as_of, _ENDED_PARTITION_FIELD.name: partition_value}
    )
    if watermark:
        # Overwrite the recent partition last, so a run that fails before then can be retried safely.
        intervals_df = materialize(intervals_df)
        history_table.replace_partitions(intervals_df.filter(~is_recent))
        intervals_df = intervals_df.filter(is_recent)
        if intervals_df.isEmpty():
            history_table.clear_partition(_RECENT)
    history_table.replace_partitions(intervals_df)
    return history_table.read().drop("as_of", _ENDED_PARTITION_FIELD.name)


def _last_covered_week(history_table: Table) -> date | None:
    if not history_table.exists():
        return None
    recent_row = (
        history_table.read()
        .filter(col(_ENDED_PARTITION_FIELD.name) == _RECENT)
        .select("as_of")
        .first()
    )
    # If there are no recent intervals, every week since the last interval ended was empty.
    (week,) = recent_row or history_table.read().agg(F.max("as_of")).first()
    return week


def unlikely_customer_moves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score how unlikely each customer's latest transitions are, given earlier weeks, to detect mismatched records.

    ``surprise`` is the negative log-likelihood under one Markov chain per variable, with add-one smoothing.
    """
    table = open_feature_table(spark, source)
    weeks = table.weeks
    latest_position = len(table.weeks) - 1
    variables = table.monitored(settings.rules, weeks)
    snapshots_df = table.rows(weeks)

    matched_df = customer_timeline(table, variables, settings.id_column).filter(
        col("previous").isNotNull()
    )
    pairs_df = category_pairs(
        matched_df, (col("position") == latest_position).alias("is_newest")
    )
    transitions_df = compare_with_earlier_weeks(
        count_transitions(pairs_df, variables), col("is_newest")
    )
    category_count = count_distinct(as_category("value")).alias("categories")
    cardinality_df = replace_slot_with_variable(
        cells(snapshots_df, texts(snapshots_df, variables))
        .groupBy("slot")
        .agg(category_count),
        variables,
    )
    probability = (col("made_before") + 1) / (col("started_before") + col("categories"))
    transition_scores = measure_frame(
        transitions_df.join(broadcast(cardinality_df), "variable").select(
            *MOVE_COLUMNS, (-log(probability)).alias("cost")
        )
    )

    last_two_weeks_df = table.rows(weeks[-2:]).withColumn(
        "on_latest", snapshot_position(weeks) == latest_position
    )
    latest_transitions_df = replace_slot_with_variable(
        category_pairs(
            match_unique_ids(
                last_two_weeks_df,
                settings.id_column,
                texts(last_two_weeks_df, variables),
            ),
            "id",
        ),
        variables,
    )
    return (
        lookup_join(latest_transitions_df, transition_scores, MOVE_COLUMNS)
        .groupBy(col("id").alias(settings.id_column))
        .agg(
            count_if(is_distinct_from("previous_value", "latest_value"))
            .cast("int")
            .alias("changed_count"),
            F.sum("cost").alias("surprise"),
        )
    )
