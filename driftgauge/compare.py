"""Drift and transition monitors for any two DataFrames, with no commit log or storage required."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftgauge.errors import (
    MissingIdColumnError,
    NoCategoricalColumnsError,
    NoMonitoredColumnsError,
)
from driftgauge.operators.cardinality import CardinalityProfile
from driftgauge.operators.crosstab import (
    format_crosstab,
    transition_counts,
    with_percentages,
)
from driftgauge.operators.drift import format_drift_report, pair_shares
from driftgauge.operators.sides import union_sides
from driftgauge.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def compare_distributions(
    latest: DataFrame,
    previous: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each category's count and share in both DataFrames, flagging share changes above the threshold.

    ``columns`` defaults to the columns of ``latest`` selected by ``settings.rules``. Columns missing
    from either DataFrame are logged and skipped.
    """
    requested_columns = (
        settings.rules.select(latest.columns)
        if columns is None
        else dict.fromkeys(columns)
    )
    common_columns = set(latest.columns) & set(previous.columns)
    if missing_columns := [
        name for name in requested_columns if name not in common_columns
    ]:
        log.warning(
            "Skipping columns that a snapshot lacks: %s", ", ".join(missing_columns)
        )
    variables = [name for name in requested_columns if name in common_columns]
    if not variables:
        raise NoMonitoredColumnsError()
    return format_drift_report(
        pair_shares(union_sides(latest, previous), variables), settings.threshold
    )


def compare_transitions(
    latest: DataFrame,
    previous: DataFrame,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return a crosstab of value transitions, matched by id, for each categorical column in both DataFrames.

    ``columns`` restricts which common columns are considered when detecting categorical columns.
    """
    common_columns = set(latest.columns) & set(previous.columns)
    if settings.id_column not in common_columns:
        raise MissingIdColumnError(settings.id_column)
    candidates = sorted(
        common_columns.intersection(common_columns if columns is None else columns)
        - {settings.id_column}
    )
    combined_df = union_sides(latest, previous)
    min_cardinality = settings.min_cardinality
    max_cardinality = settings.max_cardinality
    profile = CardinalityProfile(
        combined_df, candidates, "on_latest", max_cardinality, probed=[True]
    )
    variables = profile.within_range(
        [True, False], candidates, min_cardinality, max_cardinality
    )
    if not variables:
        raise NoCategoricalColumnsError(min_cardinality, max_cardinality)
    counts_df = transition_counts(
        combined_df, settings.id_column, variables, profile.codebook(variables)
    )
    return format_crosstab(with_percentages(counts_df))
