"""Load per-team settings from the ``monitor_configs`` table."""

from pyspark.sql import Row, SparkSession

from driftgauge.settings import ColumnRules, Settings
from driftgauge.sources.inputs import Source, read_input
from driftgauge.sources.metadata import collect_metadata


def load_team_settings(spark: SparkSession, source: Source) -> dict[int, Settings]:
    """Return each team's settings, keyed by ``config_id``."""
    configs = collect_metadata(read_input(spark, source, "monitor_configs"))
    return {
        config.config_id: _parse_settings(config)
        for config in sorted(configs, key=lambda row: row.config_id)
    }


def _parse_settings(config: Row) -> Settings:
    def non_null(values: list[str | None]) -> tuple[str, ...]:
        return tuple(value for value in values if value is not None)

    return Settings(
        rules=ColumnRules(
            non_null(config.prefixes),
            non_null(config.exclude_suffixes),
            non_null(config.exclude_columns),
        ),
        id_column=config.id_column,
        latest_rn=config.rn1,
        previous_rn=config.rn2,
        threshold=config.drift_threshold,
        min_cardinality=config.min_cardinality,
        max_cardinality=config.max_cardinality,
    )
