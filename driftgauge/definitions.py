"""Reference SQL definitions of the job results.

The queries target DuckDB, favour readability over performance, and refer to the input tables
by name. The tests validate each job against its SQL definition, if it has one.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE / "plans" / "shared_terms.sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(
        path.stem for path in _PACKAGE.rglob("*.sql") if path != _SHARED_CTES_PATH
    )


def load_sql_definition(job_name: str) -> str:
    """Return a standalone query for the job's result under the default settings."""
    (path,) = _PACKAGE.rglob(f"{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all SQL definitions to the query."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
