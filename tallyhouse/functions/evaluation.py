"""Helpers that control how often, and in which order, Spark evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive column once per row, however often it is referenced downstream.

    Spark inlines a column's expression into every filter on it, which would parse the same text
    several times. Generators cannot be inlined, and this one yields exactly one row.
    """
    return F.explode(F.array(column))


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Later conditions are not evaluated."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
