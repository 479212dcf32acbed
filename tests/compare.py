"""Helpers for reading job results and comparing them with their reference SQL definitions."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.definitions import get_definition_sql, with_shared_ctes

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class JobCase(NamedTuple):
    """A test case holding a job's input tables and its expected rows in sorted order.

    The optional `where` and `columns` filter and project the result before comparison.
    """

    tables: Mapping[str, Iterable]
    expected: list[tuple]
    columns: str = ""
    where: str = "true"

    def check(self, result_df: DataFrame) -> None:
        """Assert that the result matches the expected rows, within floating-point tolerance."""
        _assert_same_rows(
            collect_rows(result_df.filter(self.where), *self.columns.split()),
            self.expected,
        )


def run_checks_concurrently(check: Callable, items: Iterable) -> dict[object, Future]:
    """Run `check` on each item in a thread pool, since tiny jobs mostly wait. Return futures by item."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {item: pool.submit(check, item) for item in items}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet input in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet min/max statistics exclude NaN, so DuckDB must not use them to evaluate predicates.
        scan = f"read_parquet('{files}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query over the inputs and the definitions' shared CTEs, returning sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sort_rows(connection.sql(with_shared_ctes(sql)).fetchall())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, with nulls first and NaN last."""

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def read_parquet_rows(table_dir: Path, *columns: str) -> list[tuple]:
    """Read a Parquet table as sorted tuples, using PyArrow as a reader independent of Spark."""
    table = pq.read_table(table_dir, columns=list(columns) or None)
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Read the header and rows of a single-file CSV report, independently of Spark."""
    (part_file,) = report_dir.glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    if left[:1] == right[:1]:
        return is_within_edit_distance(left[1:], right[1:], max_edits)
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def assert_matches_reference(
    result_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the output of the job's reference SQL on the inputs."""
    assert_matches_sql(result_df, get_definition_sql(job_name), data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match a query's, within floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types))
        expected = sort_rows(relation.fetchall())
    assert result_df.dtypes == expected_dtypes, (result_df.dtypes, expected_dtypes)
    _assert_same_rows(collect_rows(result_df), expected)


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
