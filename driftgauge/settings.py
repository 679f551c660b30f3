"""Column selection rules and drift thresholds."""

from collections.abc import Iterable
from dataclasses import dataclass

# Naming conventions of the feature table.
HOUSEHOLD_PREFIX = "hh_"
INDIVIDUAL_PREFIX = "ind_"
RAW_NUMERIC_SUFFIXES = ("_value", "_scr")
CUSTOMER_ID = "customer_id"
HOUSEHOLD_ID = "household_id"

# Raw values and scores, monitored as numeric rather than categorical features.
RAW_NUMERIC_COLUMNS = (
    "hh_property_value",
    "hh_affluence_scr",
    "ind_spend_value",
    "ind_churn_scr",
)

# Columns used to segment customers when isolating a localized issue.
SEGMENT_COLUMNS = ("hh_region", "source_system")


@dataclass(frozen=True)
class ColumnRules:
    """Rules for selecting monitored columns by name. Matching is literal and case-sensitive.

    ``include_columns`` overrides all other rules. If ``prefixes`` is empty, only those columns are monitored.
    """

    prefixes: tuple[str, ...] = (HOUSEHOLD_PREFIX, INDIVIDUAL_PREFIX)
    exclude_suffixes: tuple[str, ...] = RAW_NUMERIC_SUFFIXES
    exclude_columns: tuple[str, ...] = (CUSTOMER_ID, HOUSEHOLD_ID)
    include_columns: tuple[str, ...] = ()

    def exclusion(self, name: str) -> str | None:
        """Return the reason the column is excluded, or None if it is monitored."""
        if name in self.include_columns:
            return None
        if name in self.exclude_columns:
            return "excluded_name"
        if not name.startswith(tuple(self.prefixes)):
            return "no_prefix"
        if name.endswith(tuple(self.exclude_suffixes)):
            return "excluded_suffix"
        return None

    def select(self, names: Iterable[str]) -> tuple[str, ...]:
        """Return the monitored column names, preserving input order."""
        return tuple(name for name in names if self.exclusion(name) is None)


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    ``latest_rn`` and ``previous_rn`` select the weekly snapshots to compare by rank, where 1 is the newest.
    ``threshold`` is in percentage points. A column is categorical when it has at least
    ``min_cardinality`` and fewer than ``max_cardinality`` distinct values.
    """

    rules: ColumnRules = ColumnRules()
    id_column: str = CUSTOMER_ID
    household_column: str = HOUSEHOLD_ID
    household_prefix: str = HOUSEHOLD_PREFIX
    latest_rn: int = 1
    previous_rn: int = 2
    threshold: float = 5.0
    min_cardinality: int = 2
    max_cardinality: int = 20


DEFAULTS = Settings()
