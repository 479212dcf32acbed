"""Brute-force reference DuckDB SQL that the tests compare the corpus jobs against."""

from __future__ import annotations

from importlib import resources


def get_definition_sql(job: str) -> str:
    """Return the job's reference query, ready to run against views of the input tables."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text("utf-8")
