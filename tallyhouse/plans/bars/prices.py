"""Price reports by bar. Prices stay in each bar's local currency, and NaN is treated as null."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import value_runs
from tallyhouse.plans.bars.loads import read_till_rows
from tallyhouse.plans.bars.sales import get_valid_sales
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics

_BAR_DRINK_KEY = ("bar_id", "drink")
_FILE_ORDER = ("source_row", "received_at")

# Pre-aggregated sales are shuffled to merge partial counts, find list prices and total by day.
_COUNT_PATH_SHUFFLES = 3
# This many rows (about 10 MB) are too few to be worth splitting across tasks.
_SMALL_PARTITION_ROWS = 100_000


def get_menu_items(sales: DataFrame) -> DataFrame:
    """Return the ``price`` and ``source_row`` of the first sale for each bar and drink.

    Sales are ranked in file order, with null prices last.
    """
    sale_prices = sales.select(
        *_BAR_DRINK_KEY, nan_to_null(F.col("price")).alias("price"), *_FILE_ORDER
    )
    order_cols = [F.col("price").isNull(), *_FILE_ORDER]
    return first_per_key(sale_prices, _BAR_DRINK_KEY, order_cols).drop("received_at")


def get_list_prices(sales: DataFrame) -> DataFrame:
    """Return the rows of `get_menu_items` that have a price."""
    return get_menu_items(sales.dropna(subset=["price"]))


def first_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price list: each bar's first recorded price for each drink."""
    return get_list_prices(get_valid_sales(read_till_rows(spark, data_dir)))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each bar and drink, with validity periods.

    Reverting to an earlier price starts a new version.
    """
    priced_sales = get_valid_sales(read_till_rows(spark, data_dir)).dropna(
        subset=["price"]
    )
    return value_runs(
        priced_sales, _BAR_DRINK_KEY, ["sold_at", *_FILE_ORDER], "price"
    ).select(
        *_BAR_DRINK_KEY,
        F.col("run_no").alias("version"),
        "price",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("row_count").alias("sale_count"),
    )


def daily_takings_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's daily revenue with the revenue expected at list prices.

    Low-volume bars are shuffled once, so one task computes a bar's list prices and totals.
    High-volume bars are pre-aggregated before the shuffle, then joined to their list prices.
    """
    till_rows = read_till_rows(spark, data_dir)
    sales = get_valid_sales(till_rows).withColumn("price", nan_to_null(F.col("price")))
    is_hot_key, num_partitions = _plan_skew_split(till_rows)
    small_bar_sales = _add_list_price_by_partition(
        sales.filter(~is_hot_key), num_partitions
    )
    hot_bar_sales = _count_sales_with_list_price(sales.filter(is_hot_key))
    return _aggregate_daily_totals(
        small_bar_sales.unionByName(hot_bar_sales, allowMissingColumns=True)
    )


def _plan_skew_split(till_rows: DataFrame) -> tuple[Column, int]:
    """Return a predicate for hot-key bars and a partition count for the remaining bars.

    Both affect performance only. A bar is a hot key if it would fill over a quarter of a partition.
    All bars are treated as hot if pre-aggregation reduces the row count enough to offset its
    shuffles. Rows with a null ``bar_id`` take the hot-key path and match no list price.
    """
    group_hash = F.xxhash64("drink", "price", F.substring_index("sale_time", " ", 1))
    bar_stats = till_rows.groupBy("bar_id").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(group_hash, rsd=0.3).alias("groups"),
    )
    bar_stats, totals = checkpoint_with_metrics(
        bar_stats, rows=F.sum("rows"), groups=F.sum("groups")
    )
    if not totals["rows"] or totals["rows"] >= _COUNT_PATH_SHUFFLES * totals["groups"]:
        return F.lit(True), 1

    # At this partition count, a partition holds no more raw rows than it would aggregated rows.
    max_partitions = _COUNT_PATH_SHUFFLES * int(
        bar_stats.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        max_partitions, math.ceil(totals["rows"] / _SMALL_PARTITION_ROWS)
    )
    hot_bars = (
        bar_stats.filter(F.col("rows") > totals["rows"] / num_partitions / 4)
        .dropna()
        .collect()
    )
    return (
        F.col("bar_id").isNull()
        | F.col("bar_id").isin([row.bar_id for row in hot_bars]),
        num_partitions,
    )


def _add_list_price_by_partition(sales: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition sales by bar and add ``list_price`` using a window within each partition."""
    file_order_window = (
        Window.partitionBy(*_BAR_DRINK_KEY)
        .orderBy(*_FILE_ORDER, F.desc("sale_date"), F.desc("price"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    list_price = F.first("price", ignorenulls=True).over(file_order_window)
    return (
        sales.select(
            "bar_id", "sale_date", "received_at", "source_row", "price", "drink"
        )
        .repartition(num_partitions, "bar_id")
        .withColumns({"sales": F.lit(1), "list_price": list_price})
    )


def _count_sales_with_list_price(sales: DataFrame) -> DataFrame:
    """Count ``sales`` by bar, drink, day and price, then join the ``list_price``."""
    first_sale = F.min(F.struct(*_FILE_ORDER)).alias("first_sale")
    grouped_sales = sales.groupBy(*_BAR_DRINK_KEY, "sale_date", "price")
    sale_counts = checkpoint(grouped_sales.agg(F.count("*").alias("sales"), first_sale))
    grouped_prices = sale_counts.filter(F.col("price").isNotNull()).groupBy(
        *_BAR_DRINK_KEY
    )
    list_prices = grouped_prices.agg(
        F.min_by("price", "first_sale").alias("list_price")
    )
    return lookup_join(sale_counts, list_prices, _BAR_DRINK_KEY, "left")


def _aggregate_daily_totals(sale_counts: DataFrame) -> DataFrame:
    """Aggregate ``sales`` counts into daily totals per bar, at ``price`` and at ``list_price``."""
    price = F.col("price")
    list_price = F.col("list_price")
    quantity = F.col("sales")

    def sum_revenue(unit_price: Column) -> Column:
        return F.round(F.coalesce(F.sum(unit_price * quantity), F.lit(0.0)), 2)

    return sale_counts.groupBy("bar_id", "sale_date").agg(
        F.sum(quantity).alias("sale_count"),
        sum_revenue(price).alias("charged_total"),
        sum_revenue(list_price).alias("list_total"),
        F.sum(F.when(price != list_price, quantity).otherwise(0)).alias(
            "off_list_count"
        ),
    )


def suspect_list_prices(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find list prices that were probably mistyped, before they distort revenue reports.

    The list price is the first recorded price. It is flagged if it is not positive, or is at least
    `factor` times higher or lower than ``usual_price``: the most frequently charged price, with
    ties broken by the lowest.
    """
    first_sale = F.min(F.struct(*_FILE_ORDER)).alias("first_sale")
    quantity = F.col("sales")
    list_price = F.col("list_price")
    usual_price = F.col("usual_price")
    flag_reason = first_matching_reason(
        not_positive=list_price <= 0,
        too_high=(usual_price > 0) & (list_price >= usual_price * factor),
        too_low=list_price * factor <= usual_price,
    )
    return (
        get_valid_sales(read_till_rows(spark, data_dir))
        .dropna(subset=["price"])
        .groupBy(*_BAR_DRINK_KEY, "price")
        .agg(F.count("*").alias("sales"), first_sale)
        .groupBy(*_BAR_DRINK_KEY)
        .agg(
            F.min_by("price", "first_sale").alias("list_price"),
            F.min_by("price", F.struct(-quantity, "price")).alias("usual_price"),
            F.max(quantity).alias("usual_count"),
            F.sum(quantity).alias("sale_count"),
        )
        .withColumn("fault", flag_reason)
        .dropna(subset=["fault"])
    )
