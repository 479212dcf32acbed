"""Append new feed files to an existing warehouse without reprocessing historical sales.

Each batch's new rows are validated and staged for all tables before any are published. If a run
fails after staging, the next run completes it, so every sale is appended exactly once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import checked
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.bars import warehouse
from tallyhouse.plans.bars.loads import feed_sales
from tallyhouse.plans.bars.usage import DATE_BAR_GLASS_KEY, REPORT_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.arrivals import IngestionLog
from tallyhouse.sources.batch_tables import AppendTable
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import InputSource, read_input
from tallyhouse.sources.outputs import Outputs

_BAR_DRINK_KEY = ["bar_id", "drink_id"]
_APPEND_TABLES = ("drink_ids", "drinks_dim", "prices", "sales")
_FILE_ORDER = ("file_id", "file_path", "line_no")


def _stage_append(
    database: Database, sales: DataFrame, catalog: DataFrame, staging: Outputs
) -> None:
    """Stage the new rows for each table, along with the full updated usage report."""
    spark = database.spark
    existing_ids = database.table("drink_ids")
    new_drinks = (
        sales.select("drink").distinct().join(existing_ids, "drink", "left_anti")
    )
    new_ids = with_global_row_number(
        new_drinks, ["drink"], "drink_id", start=existing_ids.count()
    )[existing_ids.columns]
    keyed_sales = lookup_join(sales, existing_ids.union(new_ids), ["drink"])

    def build_new_drinks() -> DataFrame:
        drink_glasses = warehouse.join_drinks_to_glasses(
            new_ids, catalog, database.table("glasses_dim")
        ).dropna()
        new_dim_rows = warehouse.checked_table("drinks_dim", drink_glasses)
        warehouse.checked_table(
            "drinks_dim", database.table("drinks_dim").union(new_dim_rows)
        )
        return new_dim_rows

    def build_new_prices() -> DataFrame:
        order_cols = [name for name in _FILE_ORDER if name in sales.columns]
        priced_sales = keyed_sales.select(*_BAR_DRINK_KEY, "price", *order_cols).dropna(
            subset=["price"]
        )
        first_prices = first_per_key(priced_sales, _BAR_DRINK_KEY, order_cols)
        new_prices = first_prices.join(
            database.table("prices"), _BAR_DRINK_KEY, "left_anti"
        )
        return warehouse.checked_table("prices", new_prices)

    build_new_sales = partial(
        checked, keyed_sales[database.table("sales").columns], "sales"
    )
    validated = run_concurrently(
        spark, build_new_drinks, build_new_prices, build_new_sales
    )
    updates = dict(zip(_APPEND_TABLES, [new_ids, *validated]))
    all_drinks = database.table("drinks_dim").union(updates["drinks_dim"])
    updates["menus"], usage = warehouse.aggregate_sales(
        database, updates["sales"], all_drinks
    )
    grouped_usage = (
        database.table("daily_usage")[usage.columns]
        .union(usage)
        .groupBy(*DATE_BAR_GLASS_KEY)
    )
    totals = grouped_usage.agg(F.sum("glass_count").alias("glass_count"))
    updates["daily_usage"] = warehouse.build_usage_report(database, totals)
    run_concurrently(
        spark, *(partial(staging.replace_table, *table) for table in updates.items())
    )
    files.write_text(spark, staging.path("_SUCCESS"), "")


def _publish_staged(database: Database, staging: Outputs) -> None:
    """Move the staged files into their tables. Idempotent: a retry moves only the remaining files."""
    for table in _APPEND_TABLES:
        database.adopt_files(table, staging.path(table))
    report = database.spark.read.schema(REPORT_SCHEMA).parquet(
        staging.path("daily_usage")
    )
    database.replace("daily_usage", REPORT_SCHEMA, report)


def append_feeds_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Append unprocessed feed files to the warehouse and update its usage report.

    Builds the warehouse in `output_dir` first if it does not exist. Feeds are read from the data
    directory `feeds_dir`, which defaults to `data_dir`. New drinks get the next available ids, and
    a price is inserted only if the bar has none for that drink. The warehouse's ``appends``
    directory tracks the processed files and their ``quarantined_feed_lines``; a rebuild resets it.

    Returns the previous and current sale counts for each bar and drink with sales appended since
    the build.
    """
    outputs = Outputs(spark, output_dir)
    if not warehouse.get_append_outputs(outputs):
        warehouse.build_warehouse(spark, data_dir, outputs.folder)
    database = warehouse.open_warehouse(spark, outputs.folder)
    append_outputs = warehouse.get_append_outputs(outputs)
    catalog = read_input(spark, data_dir, "drink_catalog")
    ingestion_log = IngestionLog(append_outputs)
    added_sales = AppendTable(
        spark,
        append_outputs.path("added_sales"),
        "bar_id bigint, drink_id bigint, sale_count bigint",
    )
    ingestion_log.receive(InputSource(feeds_dir or data_dir, "feed_lines", feed_sales))
    for batch_id, sales in ingestion_log.batches(added_sales):
        staging = Outputs(spark, append_outputs.path(f"staged/{batch_id}"))
        needs_staging = not files.is_write_complete(spark, staging.folder)
        if needs_staging:
            _stage_append(database, sales, catalog, staging)
        _publish_staged(database, staging)
        added_sales.append(batch_id, spark.read.parquet(staging.path("menus")))
        if needs_staging:
            files.remove_working_folder(spark, staging.path("daily_usage"))

    new_counts = (
        added_sales.read()
        .groupBy(*_BAR_DRINK_KEY)
        .agg(F.sum("sale_count").alias("new_count"))
    )
    previous_count = (F.col("sale_count") - F.col("new_count")).alias("previous_count")
    return (
        database.table("sales")
        .groupBy(*_BAR_DRINK_KEY)
        .agg(F.count("*").alias("sale_count"), F.max("sold_at").alias("last_sold_at"))
        .join(new_counts, _BAR_DRINK_KEY)
        .join(database.table("prices"), _BAR_DRINK_KEY, "left")
        .select(*_BAR_DRINK_KEY, previous_count, "sale_count", "last_sold_at", "price")
    )
