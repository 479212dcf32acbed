"""Typed Parquet tables registered in the Spark catalog for SQL queries and scripts."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import empty_table
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import files

# The current database is shared by all threads in a session, so changes must be serialized.
_current_database_lock = threading.Lock()


class Database:
    """A catalog database whose tables are the subfolders of `folder`.

    Tables created by scripts are stored in ``script_tables`` under `script_folder`, which defaults
    to `folder`. Their DDL is saved alongside them, so they survive without a persistent metastore
    and any later session that opens the same folders can query or drop them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, script_folder: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._script_tables = (
            f"{files.qualify_path(spark, script_folder or folder)}/script_tables"
        )
        self._definitions = f"{self._script_tables}/definitions.json"
        path_hash = hashlib.sha256(f"{self.folder} {self._script_tables}".encode())
        self.name = f"tallyhouse_{path_hash.hexdigest()[:12]}"
        if not spark.catalog.databaseExists(self.name):
            self._create()

    def _create(self) -> None:
        """Create the database in the catalog and restore tables created by earlier scripts.

        Spark refuses to create a managed table over existing files, so each table is created
        empty in scratch space and its location is then changed to the existing folder.
        """
        spark = self.spark
        tables = self._script_table_names()
        sql = spark.sql
        location = {"at": self._script_tables}
        initial_location = (
            {"at": new_scratch_path(spark, "database")} if tables else location
        )
        sql(f"CREATE DATABASE `{self.name}` LOCATION :at", initial_location)
        if not tables:
            return
        has_ddl = files.exists(spark, self._definitions)
        definitions = (
            json.loads(files.read_text(spark, self._definitions)) if has_ddl else {}
        )
        for table in tables:
            # A killed script may leave no DDL. Use a placeholder schema so the table can be dropped.
            definition = definitions.get(table, "(unfinished BOOLEAN) USING parquet")
            identifier = self._identifier(table)
            folder = f"{self._script_tables}/{table}"
            sql(f"CREATE TABLE {identifier} {definition}")
            sql(f"ALTER TABLE {identifier} SET LOCATION :at", {"at": folder})
            if "\nPARTITIONED BY" in definition:
                spark.catalog.recoverPartitions(identifier)
        sql(f"ALTER DATABASE `{self.name}` SET LOCATION :at", location)

    def _script_table_names(self) -> list[str]:
        return [
            n for n in files.list_names(self.spark, self._script_tables) if "." not in n
        ]

    def _identifier(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def declare(self, table: str, schema: str) -> None:
        """Register an external table with the given schema, keeping any existing data files."""
        folder = f"{self.folder}/{table}"
        files.make_folder(self.spark, folder)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier(table)}")
        self.spark.sql(
            f"CREATE TABLE {self._identifier(table)} ({schema}) USING parquet LOCATION :folder",
            {"folder": folder},
        )

    def replace(self, table: str, schema: str, df: DataFrame | None = None) -> None:
        """Recreate a table with the given schema, populated from `df` or left empty."""
        files.require_replaceable(self.spark, f"{self.folder}/{table}")
        self.declare(table, schema)
        df = empty_table(self.spark, schema) if df is None else df
        self._insert(table, df, overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name regardless of order or case."""
        self._insert(table, df, overwrite=False)

    def adopt_files(self, table: str, folder: str) -> None:
        """Move the Parquet files in `folder` into the table. They must match its schema."""
        for name in files.list_names(self.spark, folder):
            if name.endswith(".parquet"):
                files.publish(
                    self.spark, f"{folder}/{name}", f"{self.folder}/{table}/{name}"
                )
        self.spark.catalog.refreshTable(self._identifier(table))

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.select(*self.table(table).columns)
        aligned_df.write.insertInto(self._identifier(table), overwrite=overwrite)

    def table(self, table: str) -> DataFrame:
        """Return a table as a DataFrame."""
        return self.spark.table(self._identifier(table))

    def query(self, sql: str, **parameters: Any) -> DataFrame:
        """Run a query, resolving unqualified table names against this database."""
        with self._as_current():
            return self.spark.sql(sql, parameters)

    def run_script(self, script: str) -> DataFrame:
        """Run SQL statements in order, stopping at the first error, and return the last result."""
        with self.keeping_tables(), self._as_current():
            try:
                return self.spark.sql(f"BEGIN\n{script}\nEND")
            except ParseException:
                # Safe to retry: nothing has run, and only the final semicolon may be missing.
                if script.rstrip().endswith(";"):
                    raise
                return self.spark.sql(f"BEGIN\n{script}\n;END")

    @contextmanager
    def keeping_tables(self) -> Iterator[None]:
        """Persist the DDL of script-created tables when the context exits."""
        try:
            yield
        finally:
            definitions = {}
            for table in self._script_table_names():
                if self.spark.catalog.tableExists(
                    identifier := self._identifier(table)
                ):
                    ddl = self.spark.sql(f"SHOW CREATE TABLE {identifier}").first()[0]
                    definitions[table] = ddl[ddl.index("(") :]
            if definitions:
                files.write_text(
                    self.spark, self._definitions, json.dumps(definitions, indent=1)
                )

    @contextmanager
    def _as_current(self) -> Iterator[None]:
        with _current_database_lock:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.name)
            try:
                yield
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)
