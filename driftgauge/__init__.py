"""Drift and transition monitoring for versioned feature tables, built on PySpark."""

from driftgauge.compare import compare_distributions, compare_transitions
from driftgauge.errors import MonitorError
from driftgauge.plans.monitoring.weekly import RunReport, run_weekly
from driftgauge.settings import ColumnRules, Settings
from driftgauge.sources.feature_table import open_feature_table
from driftgauge.sources.inputs import Inputs
from driftgauge.sources.outputs import Outputs, ResultStore

__all__ = [
    "ColumnRules",
    "Inputs",
    "MonitorError",
    "Outputs",
    "ResultStore",
    "RunReport",
    "Settings",
    "compare_distributions",
    "compare_transitions",
    "open_feature_table",
    "run_weekly",
]
