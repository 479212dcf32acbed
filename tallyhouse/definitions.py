"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The queries live in a ``sql`` directory next to the jobs. They favour readability over
scalability, and the tests compare each job's output with its reference query.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "plans.bars",
    "plans.credit",
    "plans.csv_files",
    "plans.trips",
    "streaming",
)
_SHARED_CTES = "shared_terms"


def _read_sql_files(name: str) -> list[str]:
    paths = (
        resources.files(f"tallyhouse.{pkg}") / "sql" / f"{name}.sql"
        for pkg in _PACKAGES
    )
    return [path.read_text("utf-8") for path in paths if path.is_file()]


def has_sql_definition(job: str) -> bool:
    """Return whether the job has a reference query. Models and estimates have no exact one."""
    return bool(_read_sql_files(job))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``sales``, so that the query can reference them."""
    return f"WITH\n{','.join(_read_sql_files(_SHARED_CTES))}SELECT * FROM (\n{query})"


def get_definition_sql(job: str) -> str:
    """Return the job's reference query, ready to run against views of the input tables."""
    (query,) = _read_sql_files(job)
    return with_shared_ctes(query)
