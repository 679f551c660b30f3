"""Exceptions that abort a monitoring run."""


class MonitorError(Exception):
    """Raised when a run cannot produce a meaningful result. ``status`` is the code shown in reports."""

    status = "failed"


class MissingSnapshotError(MonitorError, ValueError):
    """Raised when the requested week or version is not in the commit log."""

    status = "no_snapshot"


class MissingIdColumnError(MonitorError, ValueError):
    """Raised when a snapshot is missing the id column used as the join key."""

    status = "no_id_column"

    def __init__(self, id_column: str):
        super().__init__(
            f"Rows cannot be matched: a snapshot has no column {id_column!r}."
        )


class NoMonitoredColumnsError(MonitorError, RuntimeError):
    """Raised when no monitored column is present in both snapshots."""

    status = "no_columns"

    def __init__(self):
        super().__init__("The two snapshots share no monitored column.")


class NoCategoricalColumnsError(MonitorError, RuntimeError):
    """Raised when no common column has a distinct count within the cardinality range."""

    status = "no_categorical"

    def __init__(self, min_cardinality: int, max_cardinality: int):
        super().__init__(
            f"No shared column has at least {min_cardinality} and fewer than {max_cardinality} distinct values."
        )
