"""Data quality issues that raise no drift flag: missing values, inconsistencies, stale records and lost updates."""
