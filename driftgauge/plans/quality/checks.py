"""Data quality checks on the weekly snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_micros,
    when,
)

from driftgauge.functions.clock import MICROS_PER_HOUR
from driftgauge.functions.shares import (
    exceeds_threshold,
    rounded_percentage,
    percentage_point_change,
    sum_if,
)
from driftgauge.functions.values import item_at, placeholder_sql, quoted, sql_array
from driftgauge.operators.joins import join_null_safe
from driftgauge.operators.ranks import Distribution, quantile_rank
from driftgauge.operators.sides import snapshot_position, week_at
from driftgauge.operators.unpivot import cells
from driftgauge.settings import DEFAULTS, Settings
from driftgauge.snapshots import VERSION
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame


def missing_value_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track missing values per column and week, counting nulls and placeholders separately.

    Placeholders are NaN, empty arrays, blank strings and sentinel strings such as ``N/A``.
    """
    table = open_feature_table(spark, source)
    rows = table.rows(table.weeks)
    column_names, weekly_columns = _weekly_columns(table, prefix="")
    counts = (
        cells(
            rows,
            sql_array(
                [placeholder_sql(rows.schema[name]) for name in column_names], "boolean"
            ),
            VERSION,
        )
        .groupBy(VERSION, "slot")
        .agg(
            count("*").alias("total_rows"),
            count_if(col("value").isNull()).alias("null_rows"),
            count_if("value").alias("placeholder_rows"),
        )
    )
    in_schema = col("variable").isNotNull()
    pct_missing = when(
        in_schema,
        rounded_percentage(col("null_rows") + col("placeholder_rows"), "total_rows"),
    )
    previous_pct_missing = lag("pct_missing").over(
        Window.partitionBy("slot").orderBy("position")
    )
    return (
        counts.withColumn("position", snapshot_position(table.weeks))
        .join(broadcast(weekly_columns), [VERSION, "slot"], "left")
        .withColumn("pct_missing", pct_missing)
        .withColumn(
            "pct_change",
            percentage_point_change(col("pct_missing"), previous_pct_missing),
        )
        .filter(in_schema)
        .select(
            "week",
            "variable",
            "total_rows",
            "null_rows",
            "placeholder_rows",
            "pct_missing",
            "pct_change",
        )
        .withColumn("flagged", exceeds_threshold("pct_change", settings.threshold))
    )


def household_consistency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that households with multiple customers have a single value per household feature and week.

    Conflicts are detected by comparing min and max, which avoids collecting each household's rows.
    """
    table = open_feature_table(spark, source)
    column_names, weekly_columns = _weekly_columns(table, settings.household_prefix)
    household_keys = [settings.household_column, VERSION]
    rows = table.rows(table.weeks).dropna(
        subset=[settings.household_column, settings.id_column]
    )

    check_exprs = [
        f"struct(min({c}) != max({c}), count({c}) NOT IN (0, count(*)))"
        for c in map(quoted, column_names)
    ]
    check_results = rows.groupBy(household_keys).agg(
        sql_array(
            check_exprs, "struct<conflicts: boolean, partly_null: boolean>"
        ).alias("findings")
    )
    member_counts = rows.groupBy(household_keys).agg(
        count_distinct(settings.id_column).alias("members")
    )
    shared_households = check_results.join(
        member_counts.filter(col("members") > 1), household_keys
    )
    aggregations = {
        "shared_households": count("*"),
        "conflicting_households": count_if("value.conflicts"),
        "customers_affected": sum_if(col("value.conflicts"), "members"),
        "partly_null_households": count_if("value.partly_null"),
    }
    return (
        cells(shared_households, "findings", VERSION, "members")
        .groupBy(VERSION, "slot")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(broadcast(weekly_columns), [VERSION, "slot"])
        .select("week", "variable", *aggregations)
    )


def source_freshness(
    spark: SparkSession, source: Source, stale_after_hours: int = 168
) -> DataFrame:
    """Report record age per source system at each weekly load.

    The median and 95th percentile are exact, and exclude records dated after the load.
    """
    table = open_feature_table(spark, source)
    group_keys = ["position", "source_system"]
    loaded_at = item_at(
        [week.commit_micros for week in table.weeks], "position", "bigint"
    )
    ages = (
        table.rows(table.weeks)
        .select(snapshot_position(table.weeks), "source_system", "refreshed_at")
        .select(*group_keys, (loaded_at - unix_micros("refreshed_at")).alias("value"))
    )
    age = col("value")
    aggregations = {
        "total_rows": count("*"),
        "undated_rows": count_if(age.isNull()),
        "future_rows": count_if(age < 0),
        "stale_rows": count_if(age > stale_after_hours * MICROS_PER_HOUR),
    }
    counts = ages.groupBy(group_keys).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    quantiles = Distribution.of(ages.filter(age >= 0), group_keys).values_at(
        lambda total: [quantile_rank(total, 50, 100), quantile_rank(total, 95, 100)]
    )
    return join_null_safe(counts, quantiles, group_keys, "left").select(
        week_at(table.weeks).alias("week"),
        "source_system",
        *aggregations,
        (col("picked")[0] / MICROS_PER_HOUR).alias("median_age_hours"),
        (col("picked")[1] / MICROS_PER_HOUR).alias("p95_age_hours"),
    )


def _weekly_columns(table: FeatureTable, prefix: str) -> tuple[list[str], DataFrame]:
    """Return the column names starting with ``prefix`` across all weeks, and a per-week lookup DataFrame.

    The lookup has one ``table_version, slot, week, variable`` row per matching column in each week's schema.
    """
    schemas = table.schemas(table.weeks)
    entries = [
        (week, name)
        for week, names in schemas.items()
        for name in names
        if name.startswith(prefix)
    ]
    slots = {
        name: slot
        for slot, name in enumerate(dict.fromkeys(name for _, name in entries))
    }
    rows = [(week.version, slots[name], week.day, name) for week, name in entries]
    return list(slots), metadata_frame(
        table.spark, rows, f"{VERSION} bigint, slot int, week date, variable string"
    )
