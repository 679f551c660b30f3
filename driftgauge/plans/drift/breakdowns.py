"""The latest week's drift by segment, household, tag or customer sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from driftgauge.functions.shares import percentage
from driftgauge.functions.values import as_category, as_text, column
from driftgauge.operators.drift import (
    FREQUENCY_COLUMNS,
    flag_shares,
    side_counts,
    side_frequencies,
    side_totals,
    with_totals,
)
from driftgauge.operators.joins import lookup_join, measure_frame, split_skewed_keys
from driftgauge.operators.tracing import single_rows
from driftgauge.operators.unpivot import (
    cells,
    replace_slot_with_variable,
    texts,
    variable_at,
)
from driftgauge.settings import DEFAULTS, SEGMENT_COLUMNS, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.scratch import materialize


def drift_by_segment(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segment_columns: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Measure drift within each segment to find localised issues. ``hidden`` marks drift not flagged overall.

    Rows are counted once per combination of segments; each breakdown is rolled up from those counts.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    sides_df = table.sides(comparison)
    segments = {
        f"segment_{i}": as_category(as_text(sides_df.schema[name]))
        for i, name in enumerate(segment_columns)
    }
    base_counts_df = materialize(
        side_counts(
            sides_df.withColumns(segments), comparison.variables, by=list(segments)
        )
    )
    frequency_sums = [F.sum(name).alias(name) for name in FREQUENCY_COLUMNS]

    group_keys = ["segment_by", "segment", "variable"]
    segment_counts_df = (
        base_counts_df.select(
            "*", posexplode(array(*segments)).alias("slot", "segment")
        )
        .withColumn("segment_by", variable_at(segment_columns))
        .filter(col("segment_by") != col("variable"))
    )
    segment_df = segment_counts_df.groupBy(*group_keys, "category").agg(*frequency_sums)
    segment_df = lookup_join(
        segment_df,
        measure_frame(side_totals(segment_counts_df, group_keys)),
        group_keys,
    )
    segment_df = flag_shares(segment_df, [*group_keys, "category"], settings.threshold)

    overall_df = with_totals(
        base_counts_df.groupBy("variable", "category").agg(*frequency_sums)
    )
    overall_df = flag_shares(overall_df, ["variable", "category"], settings.threshold)
    flagged_overall_df = overall_df.filter("flagged").select(
        "variable", "category", lit(True).alias("shows_overall")
    )
    return segment_df.join(flagged_overall_df, ["variable", "category"], "left").select(
        *segment_df.columns,
        (col("flagged") & col("shows_overall").isNull()).alias("hidden"),
    )


def drift_by_household(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the drift of household features, counting each household once regardless of its row count.

    Each household is assigned its most frequent category, with ties broken by lowest category.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    variables = [
        name
        for name in comparison.variables
        if name.startswith(settings.household_prefix)
    ]
    sides_df = table.sides(comparison).filter(
        column(settings.household_column).isNotNull()
    )
    household = column(settings.household_column).alias("household")
    values = texts(sides_df, variables).alias("values")
    non_skewed_df, skewed_df = split_skewed_keys(
        sides_df.select(household, "on_latest", values), ["household"]
    )
    # Non-skewed households are shuffled once, as wide rows. Skewed ones are pre-aggregated map-side.
    modes_df = _count_household_categories(non_skewed_df.repartition("household"))
    if skewed_df is not None:
        modes_df = modes_df.union(_count_household_categories(skewed_df))
    counts_df = replace_slot_with_variable(
        modes_df.groupBy("slot", "category").agg(*side_frequencies()), variables
    )
    return flag_shares(
        with_totals(counts_df), ["variable", "category"], settings.threshold
    ).withColumnsRenamed(
        {"freq_latest": "households_latest", "freq_previous": "households_previous"}
    )


def _count_household_categories(df: DataFrame) -> DataFrame:
    return (
        cells(df, "values", "household", "on_latest")
        .groupBy(
            "household", "on_latest", "slot", as_category("value").alias("category")
        )
        .agg(count("*").alias("rows"))
        .groupBy("household", "on_latest", "slot")
        .agg(F.min(struct(-col("rows"), "category")).category.alias("category"))
    )


def tag_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    list_column: str = "interest_tags",
) -> DataFrame:
    """Measure per-tag drift of an array feature, using the share of all rows that contain each tag."""
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings, [list_column])
    row_counts = table.row_counts(comparison.snapshots)
    counts_df = (
        table.sides(comparison)
        .select("on_latest", explode(array_distinct(column(list_column))).alias("tag"))
        .filter(col("tag").isNotNull())
        .groupBy("tag")
        .agg(*side_frequencies())
        .withColumns(
            {
                "total_latest": lit(row_counts[comparison.latest]),
                "total_previous": lit(row_counts[comparison.previous]),
            }
        )
    )
    return flag_shares(counts_df, ["tag"], settings.threshold)


def drift_from_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, one_in: int = 10
) -> DataFrame:
    """Estimate drift from a sample of the customers who have exactly one row in a snapshot.

    Customers are sampled by a hash of their id, so both weeks and all reruns select the same ones.
    """
    table = open_feature_table(spark, source)
    comparison = table.weekly_pair(settings)
    sampled_df = table.sides(comparison).filter(
        pmod(xxhash64(column(settings.id_column)), lit(one_in)) == 0
    )
    eligible_df = single_rows(
        sampled_df,
        settings.id_column,
        texts(sampled_df, comparison.variables),
        "on_latest",
    )
    counts_df = (
        cells(eligible_df, "values", "on_latest")
        .groupBy("slot", as_category("value").alias("category"))
        .agg(*side_frequencies())
    )
    pct_latest = percentage("freq_latest", "total_latest")
    pct_previous = percentage("freq_previous", "total_previous")
    return with_totals(
        replace_slot_with_variable(counts_df, comparison.variables)
    ).select(
        "variable",
        "category",
        col("total_latest").alias("sampled_latest"),
        col("total_previous").alias("sampled_previous"),
        pct_latest.alias("pct_latest"),
        pct_previous.alias("pct_previous"),
        (pct_latest - pct_previous).alias("pct_diff"),
    )
