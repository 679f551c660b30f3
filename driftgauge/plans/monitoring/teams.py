"""Run the monitors with per-team settings, sharing scans and joins where possible."""

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from driftgauge.errors import MissingSnapshotError, MonitorError
from driftgauge.operators.cardinality import CardinalityProfile
from driftgauge.operators.crosstab import compared_transitions, format_crosstab
from driftgauge.operators.drift import format_drift_report
from driftgauge.plans.monitoring.scope import Scope
from driftgauge.plans.views import get_compared_shares
from driftgauge.settings import Settings
from driftgauge.snapshots import (
    VERSION,
    Comparison,
    distinct_snapshots,
    distinct_variables,
)
from driftgauge.sources.configs import load_team_settings
from driftgauge.sources.feature_table import FeatureTable, open_feature_table
from driftgauge.sources.inputs import Source
from driftgauge.sources.metadata import metadata_frame

log = logging.getLogger(__name__)


def run_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each monitor can run with each team's settings, and if not, why. Writes nothing."""
    table = open_feature_table(spark, source)
    configs = load_team_settings(spark, source)
    scopes = _resolve_scopes(table, configs)
    Scope.shared_census(table, scopes.values())
    version_by_rn = {
        rn: week.version for rn, week in enumerate(reversed(table.weeks), start=1)
    }

    results = []
    for config_id, settings in configs.items():
        if scope := scopes.get(config_id):
            drift_result = (
                len(scope.pair.variables),
                len(scope.skipped),
                _get_check_status(scope.for_drift),
            )
            crosstab_result = len(scope.categorical), _get_check_status(
                scope.for_crosstab
            )
        else:
            drift_result = (None, None, MissingSnapshotError.status)
            crosstab_result = (None, MissingSnapshotError.status)
        versions = version_by_rn.get(settings.latest_rn), version_by_rn.get(
            settings.previous_rn
        )
        results.append((config_id, *versions, *drift_result, *crosstab_result))
    return metadata_frame(
        spark,
        results,
        "config_id bigint, latest_version bigint, previous_version bigint, drift_columns bigint, "
        "skipped_columns bigint, drift_status string, categorical_columns bigint, crosstab_status string",
    )


def drift_per_config(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the drift summary for each team's weeks, column rules and threshold, in one scan.

    Configs that fail validation are logged and skipped without blocking the others.
    """
    table = open_feature_table(spark, source)
    scopes = _resolve_scopes(table, load_team_settings(spark, source))
    for config_id, scope in scopes.items():
        scope.report_skipped(f"Config {config_id}")
    comparisons = _resolve_valid_configs(scopes, Scope.for_drift)

    config_lookup = metadata_frame(
        spark,
        [
            (index, config_id, scopes[config_id].settings.threshold)
            for index, config_id in enumerate(comparisons)
        ],
        "comparison int, config_id bigint, threshold double",
    )
    shares = get_compared_shares(table, list(comparisons.values())).join(
        broadcast(config_lookup), "comparison"
    )
    return format_drift_report(shares, col("threshold"), leading=["config_id"])


def crosstab_per_config(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the crosstab for each team's weeks, ID column and cardinality range, in one join per ID column.

    Configs that fail validation are logged and skipped without blocking the others.
    """
    table = open_feature_table(spark, source)
    scopes = _resolve_scopes(table, load_team_settings(spark, source))
    profile = Scope.shared_census(table, scopes.values())

    # Teams with a column that cannot be dictionary-encoded get a separate join, to avoid widening other teams' rows.
    join_groups = defaultdict(dict)
    for config_id, comparison in _resolve_valid_configs(
        scopes, Scope.for_crosstab
    ).items():
        is_unencoded = profile.codebook(comparison.variables) is None
        join_groups[scopes[config_id].settings.id_column, is_unencoded][
            config_id
        ] = comparison
    crosstabs = [
        _shared_crosstabs(table, profile, id_column, comparisons)
        for (id_column, _), comparisons in join_groups.items()
    ]
    return (
        reduce(DataFrame.union, crosstabs)
        if crosstabs
        else _shared_crosstabs(table, profile, VERSION, {})
    )


def _shared_crosstabs(
    table: FeatureTable,
    profile: CardinalityProfile,
    id_column: str,
    comparisons: dict[int, Comparison],
) -> DataFrame:
    """Compute transitions once per snapshot pair for all requested variables, then join them to each config."""
    configs_by_pair = defaultdict(dict)
    for config_id, comparison in comparisons.items():
        configs_by_pair[comparison.snapshots][config_id] = comparison
    merged = [
        Comparison(*snapshots, tuple(distinct_variables(group.values())))
        for snapshots, group in configs_by_pair.items()
    ]
    config_lookup = metadata_frame(
        table.spark,
        [
            (index, variable, config_id)
            for index, group in enumerate(configs_by_pair.values())
            for config_id, comparison in group.items()
            for variable in comparison.variables
        ],
        "comparison int, variable string, config_id bigint",
    )
    transitions = compared_transitions(
        table.rows(distinct_snapshots(merged)), id_column, merged, profile
    )
    return format_crosstab(
        transitions.join(broadcast(config_lookup), ["comparison", "variable"]),
        leading=["config_id"],
    )


def _resolve_scopes(
    table: FeatureTable, configs: dict[int, Settings]
) -> dict[int, Scope]:
    lookback_weeks = max(
        (max(config.latest_rn, config.previous_rn, 1) for config in configs.values()),
        default=1,
    )
    table.schemas([*table.commits[-1:], *table.weeks[-lookback_weeks:]])
    return _resolve_valid_configs(configs, lambda settings: Scope(table, settings))


def _resolve_valid_configs[Given, Resolved](
    configs: dict[int, Given], resolve: Callable[[Given], Resolved]
) -> dict[int, Resolved]:
    """Resolve each config, logging and skipping those that raise ``MonitorError``."""
    resolved = {}
    for config_id, config in configs.items():
        try:
            resolved[config_id] = resolve(config)
        except MonitorError as error:
            log.warning("Config %s yields nothing. %s", config_id, error)
    return resolved


def _get_check_status(check: Callable[[], Comparison]) -> str:
    try:
        check()
    except MonitorError as error:
        return error.status
    return "ok"
