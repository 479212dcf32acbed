"""Data quality checks on the raw inputs: missing, duplicate and misspelt values and their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason
from tallyhouse.functions.numbers import floor_div, leading_integer
from tallyhouse.functions.times import HOUR, epoch_micros, parse_timestamp
from tallyhouse.operators.checks import (
    missing_value_counts,
    find_orphan_keys,
    find_duplicate_keys,
)
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.quantiles import VALUE_COUNT, quantile, value_ranks
from tallyhouse.operators.reshape import union_with_label
from tallyhouse.operators.search import edit_distance_join
from tallyhouse.operators.sequences import find_missing_ranges
from tallyhouse.plans.bars.catalog import find_first_matches, with_glass
from tallyhouse.plans.bars.loads import read_till_rows
from tallyhouse.plans.bars.sales import (
    SALE_TIME_PATTERNS,
    validate_till_rows,
    get_valid_sales,
)
from tallyhouse.plans.bars.stock import read_stock_levels, normalize_stock_counts
from tallyhouse.sources.inputs import read_input


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable values in every column that the warehouse requires."""
    required_inputs = {
        "till_rows": read_till_rows(spark, data_dir)["sale_time", "drink", "price"],
        "glass_inventory": read_input(spark, data_dir, "glass_inventory"),
        "drink_catalog": read_input(spark, data_dir, "drink_catalog")[
            "drink_name", "glass_name"
        ],
    }
    conversions = {
        "sale_time": parse_timestamp("sale_time", SALE_TIME_PATTERNS),
        "stock": leading_integer(F.col("stock")),
    }
    counts = {
        table: missing_value_counts(df, conversions)
        for table, df in required_inputs.items()
    }
    passed = F.col("null_count") + F.col("unreadable_count") == 0
    return union_with_label("table_name", counts).withColumn("passed", passed)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the till rows, inventory, catalog and trips."""

    def find_duplicates(
        df: DataFrame, key_1: Column | str, key_2: Column | str
    ) -> DataFrame:
        keys = df.select(key_1, key_2).toDF("key_1", "key_2")
        string_casts = {key: F.col(key).cast("string") for key in keys.columns}
        return find_duplicate_keys(keys, keys.columns).withColumns(string_casts)

    till_rows = read_till_rows(spark, data_dir)
    inventory = read_input(spark, data_dir, "glass_inventory")
    catalog = read_input(spark, data_dir, "drink_catalog")
    trips = read_input(spark, data_dir, "cab_trips")
    return union_with_label(
        "table_name",
        {
            "till_rows": find_duplicates(till_rows, "bar_id", "source_row"),
            "glass_inventory": find_duplicates(
                normalize_stock_counts(inventory), "bar", "glass_name"
            ),
            "drink_catalog": find_duplicates(catalog, F.lower("drink_name"), F.lit("")),
            "cab_trips": find_duplicates(trips, "id", F.lit("")),
        },
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys that reference a bar, glass or drink missing from its dimension."""
    till_rows = read_till_rows(spark, data_dir)
    bar_sites = read_input(spark, data_dir, "bar_sites")
    inventory = read_input(spark, data_dir, "glass_inventory")
    catalog = read_input(spark, data_dir, "drink_catalog")
    known_bars = bar_sites.withColumnRenamed("bar_name", "bar")
    known_glasses = normalize_stock_counts(inventory).select("glass_name").distinct()
    known_drinks = find_first_matches(till_rows, catalog).join(
        known_glasses, "glass_name", "left_semi"
    )
    catalog_glasses = catalog.withColumn("glass_name", F.lower("glass_name"))
    return union_with_label(
        "relation",
        {
            "sale_bar": find_orphan_keys(till_rows, bar_sites, "bar_id"),
            "stock_bar": find_orphan_keys(inventory, known_bars, "bar"),
            "catalog_glass": find_orphan_keys(
                catalog_glasses, known_glasses, "glass_name"
            ),
            "sale_drink": find_orphan_keys(till_rows, known_drinks, "drink"),
        },
    )


def reconcile_sales_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count till rows by bar and outcome: either reported or the first reason for exclusion."""
    till_rows = read_till_rows(spark, data_dir)
    catalog = read_input(spark, data_dir, "drink_catalog")
    validated_rows = validate_till_rows(with_glass(till_rows, catalog, "left"))
    outcome = first_matching_reason(
        unknown_bar=F.col("bar_name").isNull(),
        no_glass=F.col("glass_name").isNull(),
        no_stock=F.col("stock").isNull(),
        reported=F.lit(True),
    )
    return (
        validated_rows.groupBy("bar_id", "glass_name", "reason")
        .count()
        .join(
            read_stock_levels(spark, data_dir).drop("bar_name"),
            ["bar_id", "glass_name"],
            "left",
        )
        .join(read_input(spark, data_dir, "bar_sites"), "bar_id", "left")
        .groupBy("bar_id", F.coalesce("reason", outcome).alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
    )


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each bar's ``source_row`` sequence so the missing rows can be requested again."""
    gaps = find_missing_ranges(
        read_till_rows(spark, data_dir), ["bar_id"], "source_row"
    )
    return gaps.withColumn(
        "missing_count", F.col("last_missing") - F.col("first_missing") + 1
    )


def feed_delays(spark: SparkSession, data_dir: str, late_hours: int = 72) -> DataFrame:
    """Report ingestion latency by bar to detect slow uploads and till clock skew.

    Delays are rounded down to whole hours. A sale is late if its delay exceeds `late_hours`, and
    early if ``received_at`` precedes ``sold_at``.
    """
    delay_micros = epoch_micros(F.col("received_at")) - epoch_micros(F.col("sold_at"))
    micros_per_hour = HOUR * 1_000_000
    delays = get_valid_sales(read_till_rows(spark, data_dir)).select(
        "bar_id",
        floor_div(delay_micros, micros_per_hour).alias("hours"),
        (delay_micros > late_hours * micros_per_hour).alias("late"),
        (delay_micros < 0).alias("early"),
    )
    subtotals = F.count_if("late").alias("late"), F.count_if("early").alias("early")
    return (
        value_ranks(delays, ["bar_id"], "hours", *subtotals)
        .groupBy("bar_id")
        .agg(
            F.sum(VALUE_COUNT).alias("sale_count"),
            F.sum("late").alias("late_count"),
            F.sum("early").alias("early_count"),
            quantile("hours", 0.5).alias("median_hours"),
            quantile("hours", 0.95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def suggest_name_corrections(
    raw_names: DataFrame, canonical_names: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest the closest canonical name within `max_distance` edits for each unmatched raw name.

    Both DataFrames have a single column of names, which are compared in lowercase.
    """
    canonical_names = (
        canonical_names.select(F.lower(canonical_names[0]).alias("suggestion"))
        .dropna()
        .distinct()
    )
    name_counts = (
        raw_names.dropna()
        .groupBy(F.lower(raw_names[0]).alias("typed_name"))
        .agg(F.count("*").alias("row_count"))
    )
    unmatched = name_counts.join(
        canonical_names, F.col("typed_name") == F.col("suggestion"), "left_anti"
    )
    candidates = edit_distance_join(
        unmatched, "typed_name", canonical_names, "suggestion", max_distance
    )
    best_matches = first_per_key(candidates, ["typed_name"], ["distance", "suggestion"])
    return best_matches.select("typed_name", "suggestion", "distance", "row_count")


def suggest_name_fixes(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest catalog names for misspelt drinks in the feeds and glasses in the inventory."""
    catalog = read_input(spark, data_dir, "drink_catalog")
    drinks = read_till_rows(spark, data_dir).select("drink")
    glasses = read_input(spark, data_dir, "glass_inventory").select("glass_type")
    return union_with_label(
        "kind",
        {
            "drink": suggest_name_corrections(
                drinks, catalog.select("drink_name"), max_distance
            ),
            "glass": suggest_name_corrections(
                glasses, catalog.select("glass_name"), max_distance
            ),
        },
    )
