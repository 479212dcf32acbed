"""Run analyst SQL scripts and queries against the warehouse."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.bars.warehouse import (
    build_warehouse,
    load_warehouse,
    open_warehouse,
)
from tallyhouse.sources import files
from tallyhouse.sources.inputs import should_use_stored_table
from tallyhouse.sources.outputs import Outputs

# Tables rebuilt by the analyst script bar_reports.sql.
BAR_REPORT_TABLES = ("overStockLondon", "overStockBudapest", "overStockNY")


def _is_warehouse(spark: SparkSession, directory: str) -> bool:
    return should_use_stored_table(spark, directory, "bar_dim", "bar_sites")


def _read_script(spark: SparkSession, path: str | None, default_resource: str) -> str:
    if path:
        return files.read_text(spark, path)
    return (resources.files(__package__) / default_resource).read_text("utf-8")


def run_report_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Run the report SQL script on the warehouse and return the union of its three usage tables.

    If `data_dir` is an existing warehouse, the script reads from it and writes to `output_dir`,
    or alongside the warehouse tables by default. Otherwise the six warehouse tables are first
    loaded from the inputs. `script` is the path of a custom script that overrides the packaged one.
    """
    sql_text = _read_script(spark, script, "bar_reports.sql")
    if _is_warehouse(spark, data_dir):
        database = open_warehouse(spark, data_dir, output_dir)
    else:
        database = load_warehouse(spark, data_dir, Outputs(spark, output_dir))
    database.run_script(sql_text)
    reports = {
        name: database.query("SELECT * FROM IDENTIFIER(:name)", name=name)
        for name in BAR_REPORT_TABLES
    }
    return union_with_label("table_name", reports).select(
        "sale_date",
        "bar_id",
        "glass_name",
        "table_name",
        "bar_name",
        "max_stock",
        "glass_count",
    )


def run_analyst_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Run a custom SQL file or query on the warehouse, persisting any tables it creates.

    Runs the statements in the `script` file first, then runs `query` and returns its result.
    Without a query, returns the script's last result; Spark collects that to the driver, so
    keep it small. If neither is given, runs the packaged menu review as an example.

    `data_dir` is an existing warehouse, or the inputs used to first build one in `output_dir`.
    New tables are written to `output_dir`, or alongside the warehouse tables by default, and are
    available to later runs with the same directories. If `output_dir` is set, the result is also
    written to ``query_result``.
    """
    if not script and not query:
        sql_text = _read_script(spark, None, "menu_review.sql")
        query = "SELECT * FROM menu_review"
    else:
        sql_text = script and files.read_text(spark, script)
    if _is_warehouse(spark, data_dir):
        database = open_warehouse(spark, data_dir, output_dir)
    else:
        warehouse_dir = Outputs(spark, output_dir).folder
        build_warehouse(spark, data_dir, warehouse_dir)
        database = open_warehouse(spark, warehouse_dir)
    if sql_text is not None:
        result = database.run_script(sql_text)
    if query:
        with database.keeping_tables():
            result = database.query(query)
    if output_dir and result.columns:
        return Outputs(spark, output_dir).replace_table("query_result", result)
    return result
