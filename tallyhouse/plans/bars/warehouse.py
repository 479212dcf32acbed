"""The bar warehouse: three dimensions and three fact tables that analysts query in SQL."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.checks import checked, find_orphan_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.plans.bars.catalog import find_first_matches
from tallyhouse.plans.bars.loads import read_till_rows, resolve_till_source
from tallyhouse.plans.bars.prices import get_menu_items
from tallyhouse.plans.bars.sales import (
    assign_drink_ids,
    quarantine_till_rows,
    get_valid_sales,
)
from tallyhouse.plans.bars.stock import (
    assign_glass_ids,
    quarantine_inventory,
    compute_stock_levels,
)
from tallyhouse.plans.bars.usage import (
    DATE_BAR_GLASS_KEY,
    REPORT_SCHEMA,
    join_usage_with_stock,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.arrivals import IngestionLog
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """Table definition. All columns are non-nullable; `parents` maps foreign keys to dimensions."""

    schema: str
    primary_key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)


TABLES = {
    "glasses_dim": TableSpec("glass_id bigint, glass_name string", ("glass_id",)),
    "drinks_dim": TableSpec(
        "drink_id bigint, drink_name string, glass_id bigint",
        ("drink_id",),
        {"glass_id": "glasses_dim"},
    ),
    "bar_dim": TableSpec("bar_id bigint, bar_name string", ("bar_id",)),
    "prices": TableSpec(
        "drink_id bigint, bar_id bigint, price double",
        ("bar_id", "drink_id"),
        {"drink_id": "drinks_dim", "bar_id": "bar_dim"},
    ),
    "sales": TableSpec(
        "sold_at timestamp_ntz, drink_id bigint, bar_id bigint",
        (),
        {"drink_id": "drinks_dim", "bar_id": "bar_dim"},
    ),
    "stock": TableSpec(
        "bar_id bigint, glass_id bigint, stock bigint",
        ("bar_id", "glass_id"),
        {"bar_id": "bar_dim", "glass_id": "glasses_dim"},
    ),
}

# drink_ids stores every drink's id, including drinks with no glass and therefore no dimension row.
_SCHEMAS = {name: spec.schema for name, spec in TABLES.items()} | {
    "drink_ids": "drink_id bigint, drink string"
}

# Marker file with the id of the last completed build. Empty while tables are being overwritten.
_BUILD_ID_FILE = "build_id.txt"


def join_drinks_to_glasses(
    drinks: DataFrame, catalog: DataFrame, glasses: DataFrame
) -> DataFrame:
    """Add ``glass_name`` and ``glass_id`` to drinks that have ids. Each is null if unmatched."""
    enriched = drinks.join(
        find_first_matches(drinks, catalog).select("drink", "glass_name"),
        "drink",
        "left",
    )
    return lookup_join(enriched, glasses, ["glass_name"], "left").select(
        "drink_id", F.col("drink").alias("drink_name"), "glass_id", "glass_name"
    )


def drink_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the drink dimension, with a surrogate key and glass id for each drink sold.

    Drinks with no matching glass in the inventory keep their ids, but are excluded from the
    result and written to ``drinks_without_glass``.
    """
    drinks, glasses = run_concurrently(
        spark,
        lambda: assign_drink_ids(get_valid_sales(read_till_rows(spark, data_dir))),
        lambda: assign_glass_ids(read_input(spark, data_dir, "glass_inventory")),
    )
    joined = join_drinks_to_glasses(
        drinks, read_input(spark, data_dir, "drink_catalog"), glasses
    )
    has_glass = F.col("glass_id").isNotNull()
    unmatched = joined.filter(~has_glass).drop("glass_id")
    Outputs(spark, output_dir).replace_table("drinks_without_glass", unmatched)
    return joined.filter(has_glass).drop("glass_name")


def checked_table(name: str, rows: DataFrame) -> DataFrame:
    """Select the table's columns from `rows` and enforce its not-null and primary key constraints."""
    spec = TABLES[name]
    return checked(
        rows.select(*StructType.fromDDL(spec.schema).names), name, spec.primary_key
    )


def build_warehouse_tables(
    till_rows: DataFrame, bar_sites: DataFrame, inventory: DataFrame, catalog: DataFrame
) -> dict[str, DataFrame]:
    """Build the six tables from the raw inputs, raising `ConstraintViolation` if any is invalid.

    Till rows are aggregated into menu items in one pass; drinks and prices are derived from those.
    """
    spark = till_rows.sparkSession
    sales = get_valid_sales(till_rows)
    menu_items, glasses = run_concurrently(
        spark,
        lambda: checkpoint(get_menu_items(sales)),
        lambda: assign_glass_ids(inventory),
    )
    drinks = assign_drink_ids(menu_items)

    def build_drinks_dim() -> DataFrame:
        return checked_table(
            "drinks_dim", join_drinks_to_glasses(drinks, catalog, glasses).dropna()
        )

    def build_prices() -> DataFrame:
        priced_items = menu_items.dropna(subset=["price"])
        return checked_table("prices", lookup_join(priced_items, drinks, ["drink"]))

    def build_sales() -> DataFrame:
        # Every sale has a timestamp and a menu item, so validate menu items to avoid a sales scan.
        checked(menu_items["bar_id", "drink"], "sales")
        # Sort by bar so that queries filtering on a few bars skip most pages in each file.
        return lookup_join(sales, drinks, ["drink"]).sortWithinPartitions("bar_id")

    def build_stock() -> DataFrame:
        stock_levels = compute_stock_levels(inventory, bar_sites)
        return checked_table(
            "stock", lookup_join(stock_levels, glasses, ["glass_name"])
        )

    builders = {
        "glasses_dim": partial(checked_table, "glasses_dim", glasses),
        "drinks_dim": build_drinks_dim,
        "bar_dim": partial(checked_table, "bar_dim", bar_sites),
        "prices": build_prices,
        "sales": build_sales,
        "stock": build_stock,
    }
    return dict(
        zip(builders, run_concurrently(spark, *builders.values())), drink_ids=drinks
    )


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, script_output_dir: str | None = None
) -> Database:
    """Register an existing warehouse's tables, and any created by scripts, in this session."""
    database = Database(spark, warehouse_dir, script_output_dir)
    for name, schema in {**_SCHEMAS, "daily_usage": REPORT_SCHEMA}.items():
        database.declare(name, schema)
    return database


def get_append_outputs(outputs: Outputs, build_id: str | None = None) -> Outputs | None:
    """Return the store that tracks a build's ingested feed files.

    Defaults to the last completed build, and returns None if there is none.
    """
    if not build_id and files.exists(outputs.spark, outputs.path(_BUILD_ID_FILE)):
        build_id = files.read_text(outputs.spark, outputs.path(_BUILD_ID_FILE))
    return (
        Outputs(outputs.spark, outputs.path(f"appends/{build_id}"))
        if build_id
        else None
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    till_rows: DataFrame | None = None,
) -> Database:
    """Overwrite the six warehouse tables from the inputs, quarantining invalid rows."""
    if till_rows is None:
        till_rows = read_till_rows(spark, data_dir, outputs)
    bar_sites, inventory, catalog = (
        read_input(spark, data_dir, name, outputs)
        for name in ("bar_sites", "glass_inventory", "drink_catalog")
    )
    database = Database(spark, outputs.folder)

    def write_tables() -> None:
        tables = build_warehouse_tables(till_rows, bar_sites, inventory, catalog)
        files.write_text(spark, outputs.path(_BUILD_ID_FILE), "")
        writes = (
            partial(database.replace, name, _SCHEMAS[name], df)
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)

    run_concurrently(
        spark,
        write_tables,
        lambda: quarantine_till_rows(till_rows, outputs),
        lambda: quarantine_inventory(inventory, bar_sites, outputs),
    )
    return database


def aggregate_sales(
    database: Database, sales: DataFrame, drinks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate sales into menu items and daily glass usage in a single pass.

    Menu items have one row per bar and drink, with ``sale_count`` and ``last_sold_at``.
    """
    glass_lookup = drinks.join(database.table("glasses_dim"), "glass_id")[
        "drink_id", "glass_name"
    ]
    menu_key = ["bar_id", "drink_id"]
    counts = checkpoint(
        lookup_join(sales, glass_lookup, ["drink_id"], "left")
        .withColumn("sale_date", F.col("sold_at").cast("date"))
        .groupingSets([menu_key, DATE_BAR_GLASS_KEY], *DATE_BAR_GLASS_KEY, "drink_id")
        .agg(F.count("*").alias("sale_count"), F.max("sold_at").alias("last_sold_at"))
    )
    menu_items = counts.select(*menu_key, "sale_count", "last_sold_at")
    usage = counts.select(*DATE_BAR_GLASS_KEY, F.col("sale_count").alias("glass_count"))
    return menu_items.dropna(), usage.dropna()


def find_orphans(database: Database, menu_items: DataFrame) -> DataFrame:
    """The stored ids that their dimension lacks, by ``relation`` such as ``sales.drink_id``."""

    def find_relation_orphans(name: str, foreign_key: str, parent: str) -> DataFrame:
        if name == "sales":
            return find_orphan_keys(
                menu_items, database.table(parent), foreign_key, F.col("sale_count")
            )
        return find_orphan_keys(
            database.table(name), database.table(parent), foreign_key
        )

    orphans_by_relation = {
        f"{name}.{foreign_key}": find_relation_orphans(name, foreign_key, parent)
        for name, spec in TABLES.items()
        for foreign_key, parent in spec.parents.items()
    }
    return union_with_label("relation", orphans_by_relation)


def build_usage_report(database: Database, usage: DataFrame) -> DataFrame:
    """Join daily glass usage with the warehouse's stock levels."""
    stock = database.table("stock").join(database.table("glasses_dim"), "glass_id")
    return join_usage_with_stock(usage, stock.join(database.table("bar_dim"), "bar_id"))


def build_sales_summary(database: Database, menu_items: DataFrame) -> DataFrame:
    """Return one row per bar and drink sold, enriched with price, stock and dimension attributes."""
    return (
        menu_items.join(database.table("prices"), ["bar_id", "drink_id"], "left")
        .join(database.table("bar_dim"), "bar_id", "left")
        .join(
            database.table("drinks_dim").join(
                database.table("glasses_dim"), "glass_id"
            ),
            "drink_id",
            "left",
        )
        .join(database.table("stock"), ["bar_id", "glass_id"], "left")
        .select(
            "bar_id",
            "drink_id",
            "bar_name",
            "drink_name",
            "glass_id",
            "glass_name",
            "price",
            "stock",
            "sale_count",
            "last_sold_at",
        )
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from till feeds, inventory and catalog, and return a sales summary.

    Overwrites ``glasses_dim``, ``drinks_dim``, ``bar_dim``, ``prices``, ``sales`` and ``stock``.
    If any has a null value or a duplicate primary key, all six are left unchanged. Also writes the
    ``daily_usage`` report, ``quarantined_till_rows``, ``quarantined_inventory`` and ``orphans``.
    Orphan rows, such as sales of a drink with no known glass, remain in the fact tables. Malformed
    CSV lines are written to ``quarantined_<input>_csv``.
    """
    outputs = Outputs(spark, output_dir)
    build_id = uuid.uuid4().hex
    source = resolve_till_source(spark, data_dir)
    till_rows = None
    if source.name == "feed_lines":
        # Record the files as ingested so that later appends to this build skip them.
        ingestion_log = IngestionLog(get_append_outputs(outputs, build_id))
        till_rows = ingestion_log.take(
            source, lambda lines, _: source.convert(lines, outputs)
        )
    database = load_warehouse(spark, data_dir, outputs, till_rows)
    menu_items, usage = aggregate_sales(
        database, database.table("sales"), database.table("drinks_dim")
    )
    summary, *_ = run_concurrently(
        spark,
        lambda: checkpoint(build_sales_summary(database, menu_items)),
        lambda: outputs.replace_table("orphans", find_orphans(database, menu_items)),
        lambda: database.replace(
            "daily_usage", REPORT_SCHEMA, build_usage_report(database, usage)
        ),
    )
    files.write_text(spark, outputs.path(_BUILD_ID_FILE), build_id)
    log.info("Built the warehouse in %s as database %s", outputs.folder, database.name)
    return summary
