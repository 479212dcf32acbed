"""Glass stock levels from the manually entered opening inventory and subsequent recounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason
from tallyhouse.functions.numbers import leading_integer
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import assign_surrogate_keys, with_global_row_number
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import INITIAL_BATCH, IngestionLog
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tallyhouse.sources.inputs import SCHEMAS, InputSource, read_input
from tallyhouse.sources.outputs import Outputs

# Corrections for known misspellings, matched against the full glass name.
GLASS_CORRECTIONS = {"coper mug": "copper mug"}


def normalize_stock_counts(counts: DataFrame) -> DataFrame:
    """Add the corrected ``glass_name`` and ``number``, the leading integer of the stock text."""
    normalized_cols = {
        "glass_name": F.col("glass_type"),
        "number": leading_integer(F.col("stock")),
    }
    return counts.withColumns(normalized_cols).replace(
        GLASS_CORRECTIONS, subset=["glass_name"]
    )


def validate_stock_counts(counts: DataFrame, bar_sites: DataFrame) -> DataFrame:
    """Normalize inventory or recount rows, adding ``bar_id`` and a rejection ``reason``."""
    bars = bar_sites.select("bar_id", F.col("bar_name").alias("bar"))
    null_checks = {
        "no_glass": "glass_name",
        "no_number": "number",
        "unknown_bar": "bar_id",
    }
    if "counted_at" in counts.columns:
        null_checks["no_time"] = "counted_at"
    reason = first_matching_reason(
        **{name: F.col(column).isNull() for name, column in null_checks.items()}
    )
    return lookup_join(
        normalize_stock_counts(counts), bars, ["bar"], "left"
    ).withColumn("reason", reason)


def get_rejected_counts(counts: DataFrame, bar_sites: DataFrame) -> DataFrame:
    """Return invalid inventory or recount rows with their raw values and a rejection ``reason``."""
    validated = validate_stock_counts(counts, bar_sites.dropDuplicates(["bar_name"]))
    return validated.filter(F.col("reason").isNotNull()).select(
        *counts.columns, "reason"
    )


def quarantine_inventory(
    inventory: DataFrame, bar_sites: DataFrame, outputs: Outputs
) -> None:
    """Overwrite ``quarantined_inventory`` with the inventory rows from `get_rejected_counts`."""
    outputs.set_aside(
        "quarantined_inventory", get_rejected_counts(inventory, bar_sites)
    )


def get_valid_recounts(recounts: DataFrame, bar_sites: DataFrame) -> DataFrame:
    """Return the valid recounts, with ``bar_id`` and a numeric ``stock``."""
    valid_recounts = validate_stock_counts(recounts, bar_sites).filter(
        F.col("reason").isNull()
    )
    stock = F.col("number").alias("stock")
    return valid_recounts.select(
        "bar_id", "glass_name", stock, "counted_at", "recount_id"
    )


def compute_stock_levels(inventory: DataFrame, bar_sites: DataFrame) -> DataFrame:
    """Compute the maximum ``stock`` and the ``row_count`` per registered bar and glass."""
    return (
        normalize_stock_counts(inventory)
        .dropna(subset=["glass_name", "number"])
        .groupBy(F.col("bar").alias("bar_name"), "glass_name")
        .agg(F.max("number").alias("stock"), F.count("*").alias("row_count"))
        .join(bar_sites.select("bar_id", "bar_name"), "bar_name")
    )


def read_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory in `data_dir` and apply `compute_stock_levels`."""
    inventory = read_input(spark, data_dir, "glass_inventory")
    return compute_stock_levels(
        inventory, read_input(spark, data_dir, "bar_sites")
    ).drop("row_count")


def assign_glass_ids(inventory: DataFrame) -> DataFrame:
    """Assign zero-based surrogate keys to all glasses in the inventory, by corrected name."""
    return assign_surrogate_keys(
        normalize_stock_counts(inventory), "glass_name", "glass_id"
    )


def glass_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the glass dimension, with each glass's id, maximum stock and maximum bar name."""
    glasses = (
        normalize_stock_counts(read_input(spark, data_dir, "glass_inventory"))
        .dropna(subset=["glass_name"])
        .groupBy("glass_name")
        .agg(F.max("number").alias("max_stock"), F.max("bar").alias("max_bar"))
    )
    return with_global_row_number(glasses, ["glass_name"], "glass_id").select(
        "glass_id", *glasses.columns
    )


def stock_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stock fact table, keyed by bar id and glass id.

    Writes stock levels to ``stock`` and rejected inventory rows to ``quarantined_inventory``.
    """
    outputs = Outputs(spark, output_dir)
    inventory = read_input(spark, data_dir, "glass_inventory", outputs)
    bar_sites = read_input(spark, data_dir, "bar_sites", outputs)

    def write_stock() -> DataFrame:
        stock_levels = compute_stock_levels(inventory, bar_sites)
        facts = lookup_join(stock_levels, assign_glass_ids(inventory), ["glass_name"])
        return outputs.replace_table(
            "stock", facts["bar_id", "glass_id", "stock", "row_count"]
        )

    write_quarantine = partial(quarantine_inventory, inventory, bar_sites, outputs)
    stock_table, _ = run_concurrently(spark, write_stock, write_quarantine)
    return stock_table


def _get_latest_count(counts: DataFrame) -> DataFrame:
    keys = ["bar_id", "glass_name"]
    order_by = ["counted_at", "recount_id"]
    return last_per_key(counts, keys, order_by, opening_stock=F.max("opening_stock"))


def upsert_stock_recounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert recounts into the opening stock, keeping the latest count regardless of arrival order.

    Incrementally updates ``current_stock`` and ``quarantined_recounts`` with recounts received
    since the last run. Returns one row per bar and glass, with an ``action`` of inserted, updated
    or unchanged relative to the opening stock.
    """
    outputs = Outputs(spark, output_dir)
    table = MergeTable(
        spark,
        outputs.path("current_stock"),
        """bar_id bigint, glass_name string, stock bigint, opening_stock bigint,
        counted_at timestamp_ntz, recount_id bigint""",
        _get_latest_count,
    )
    quarantine = AppendTable(
        spark,
        outputs.path("quarantined_recounts"),
        f"{SCHEMAS['stock_recounts']}, reason string",
    )
    bar_sites = read_input(spark, data_dir, "bar_sites")
    ingestion_log = IngestionLog(outputs)
    opening_stock = read_stock_levels(spark, data_dir).withColumn(
        "opening_stock", F.col("stock")
    )
    run_concurrently(
        spark,
        lambda: table.merge(INITIAL_BATCH, opening_stock),
        lambda: ingestion_log.receive_in_order(
            InputSource(data_dir, "stock_recounts"), "recount_id"
        ),
    )

    def process_batch(batch_id: int, recounts: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: table.merge(batch_id, get_valid_recounts(recounts, bar_sites)),
            lambda: quarantine.append(
                batch_id, get_rejected_counts(recounts, bar_sites)
            ),
        )

    for batch in ingestion_log.batches(table, quarantine):
        process_batch(*batch)
    action = (
        F.when(F.col("opening_stock").isNull(), "inserted")
        .when(F.col("stock") != F.col("opening_stock"), "updated")
        .otherwise("unchanged")
    )
    return table.read().drop("recount_id").withColumn("action", action)
