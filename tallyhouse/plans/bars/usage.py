"""Glass usage versus stock: shortage reports and purchase and transfer plans for each bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.intervals import concurrency_at_events
from tallyhouse.operators.ordering import with_running_aggregates
from tallyhouse.operators.sequences import join_as_of, with_streak
from tallyhouse.plans.bars.catalog import with_glass
from tallyhouse.plans.bars.loads import read_till_rows
from tallyhouse.plans.bars.sales import get_valid_sales
from tallyhouse.plans.bars.stock import read_stock_levels, get_valid_recounts
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.outputs import Outputs

BAR_GLASS_KEY = ["bar_id", "glass_name"]
DATE_BAR_GLASS_KEY = ["sale_date", *BAR_GLASS_KEY]

REPORT_SCHEMA = """
    sale_date date, bar_id bigint, glass_name string, bar_name string, max_stock bigint,
    glass_count bigint, over_stock boolean"""
_REPORT_TABLE = "usage_report"
_NUM_BAR_BUCKETS = 8


def read_glass_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales whose drink maps to a glass, adding ``glass_name``."""
    till_rows = read_till_rows(spark, data_dir)
    return get_valid_sales(
        with_glass(till_rows, read_input(spark, data_dir, "drink_catalog"))
    )


def daily_usage(glass_sales: DataFrame) -> DataFrame:
    """Compute ``glass_count`` per date, bar and glass. Pre-aggregating avoids skew in later joins."""
    return glass_sales.groupBy(*DATE_BAR_GLASS_KEY).agg(
        F.count("*").alias("glass_count")
    )


def join_usage_with_stock(
    usage: DataFrame, stock: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join daily usage with stock to build report rows, dropping usage with no matching stock."""
    return usage.join(stock, BAR_GLASS_KEY).select(
        *DATE_BAR_GLASS_KEY,
        "bar_name",
        F.col("stock").alias("max_stock"),
        "glass_count",
        (F.col("glass_count") > F.col("stock")).alias("over_stock"),
        *extra_cols,
    )


def _compute_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = daily_usage(read_glass_sales(spark, data_dir))
    return join_usage_with_stock(usage, read_stock_levels(spark, data_dir))


def daily_usage_vs_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare drinks served with glasses in stock for each day, bar and glass.

    Overwrites ``usage_report``, partitioned and sorted so `read_bar_report` can skip most of it.
    """
    partitioned_report = (
        _compute_usage_report(spark, data_dir)
        .withColumn("bar_group", F.pmod("bar_id", F.lit(_NUM_BAR_BUCKETS)))
        .hint("rebalance", "bar_group")
        .sortWithinPartitions("bar_group", "bar_id", "sale_date")
    )
    report_table = Outputs(spark, output_dir).replace_table(
        _REPORT_TABLE, partitioned_report, ["bar_group"]
    )
    return report_table.drop("bar_group")


def read_bar_report(spark: SparkSession, output_dir: str, bar_id: int) -> DataFrame:
    """Read one bar's rows from the report that `daily_usage_vs_stock` wrote to `output_dir`."""
    reader = spark.read.schema(f"{REPORT_SCHEMA}, bar_group bigint")
    bar_filter = (F.col("bar_group") == bar_id % _NUM_BAR_BUCKETS) & (
        F.col("bar_id") == bar_id
    )
    return (
        reader.parquet(f"{output_dir}/{_REPORT_TABLE}")
        .filter(bar_filter)
        .drop("bar_group")
    )


def glass_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many glasses each bar must buy to cover peak daily usage, and how many are spare."""
    bar_sites = read_input(spark, data_dir, "bar_sites")
    usage = daily_usage(read_glass_sales(spark, data_dir)).join(
        bar_sites, "bar_id", "left_semi"
    )
    peak = F.col("peak_daily_count")
    stock = F.col("stock")

    def compute_excess(amount: Column, threshold: Column) -> Column:
        return F.greatest(amount - threshold, F.lit(0))

    return (
        usage.join(read_stock_levels(spark, data_dir), BAR_GLASS_KEY, "full")
        .fillna(0, ["glass_count", "stock"])
        .groupBy(*BAR_GLASS_KEY, "stock")
        .agg(
            F.max("glass_count").alias("peak_daily_count"),
            F.count_if(F.col("glass_count") > stock).alias("days_over_stock"),
        )
        .withColumns(
            {
                "to_buy": compute_excess(peak, stock),
                "spare": compute_excess(stock, peak),
            }
        )
    )


def glass_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover shortfalls with transfers of other bars' surplus glasses, and buy only the remainder.

    For each glass, the largest surpluses and shortfalls are allocated first to keep the number
    of bars involved low. Rows with nothing to send, receive or buy are omitted.
    """
    plan = glass_purchase_plan(spark, data_dir).withColumnRenamed("to_buy", "lacking")
    # Manually entered counts can be huge, so use decimals to avoid bigint overflow in running totals.
    shortfall, surplus = (
        F.col(name).cast("decimal(28,0)") for name in ("lacking", "spare")
    )
    running_totals = with_running_aggregates(
        checkpoint(plan.select(*BAR_GLASS_KEY, "lacking", "spare")),
        ["glass_name"],
        [F.desc("lacking"), F.desc("spare"), "bar_id"],
        asked=shortfall,
        offered=surplus,
    )

    def allocate(amount: Column, running_total_col: str, limit_col: str) -> Column:
        remaining = F.col(limit_col) - (F.col(running_total_col) - amount)
        return F.greatest(F.least(amount, remaining), F.lit(0)).cast("long")

    to_receive = allocate(shortfall, "asked", "offered_total")
    return running_totals.select(
        *BAR_GLASS_KEY,
        allocate(surplus, "offered", "asked_total").alias("to_send"),
        to_receive.alias("to_receive"),
        (F.col("lacking") - to_receive).alias("to_buy"),
    ).filter(F.greatest("to_send", "to_receive", "to_buy") > 0)


def peak_glasses_in_use(
    spark: SparkSession, data_dir: str, minutes_held: int = 60
) -> DataFrame:
    """Compute peak concurrent usage per bar and glass, and count sales made while it exceeds stock.

    A glass becomes available again `minutes_held` minutes after its sale. ``peak_at`` is when the
    peak was first reached.
    """
    sales = read_glass_sales(spark, data_dir)
    shortage_sales = F.when(F.col("load") > F.col("stock"), F.col("sales")).otherwise(0)
    return (
        concurrency_at_events(sales, BAR_GLASS_KEY, "sold_at", minutes_held * MINUTE)
        .groupBy(*BAR_GLASS_KEY, "load")
        .agg(F.sum("event_count").alias("sales"), F.min("sold_at").alias("first_at"))
        .join(read_stock_levels(spark, data_dir), BAR_GLASS_KEY)
        .groupBy(*BAR_GLASS_KEY, "stock")
        .agg(
            F.max("load").alias("peak_in_use"),
            F.max_by("first_at", "load").alias("peak_at"),
            F.sum(shortage_sales).alias("short_sales"),
        )
    )


def shortage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a bar's usage of a glass exceeded its stock."""
    shortage_days = _compute_usage_report(spark, data_dir).filter("over_stock")
    return (
        with_streak(shortage_days, BAR_GLASS_KEY, "sale_date")
        .groupBy(*BAR_GLASS_KEY, "streak")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.max(F.col("glass_count") - F.col("max_stock")).alias("worst_shortfall"),
        )
        .drop("streak")
    )


def usage_vs_stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's usage with the latest stock count as of the start of that day."""
    bar_sites = read_input(spark, data_dir, "bar_sites")
    usage = daily_usage(read_glass_sales(spark, data_dir)).join(
        bar_sites, "bar_id", "left_semi"
    )
    recounts = (
        get_valid_recounts(read_input(spark, data_dir, "stock_recounts"), bar_sites)
        .withColumn("sale_date", F.date_add(F.col("counted_at").cast("date"), 1))
        .withColumnRenamed("stock", "recounted")
    )
    effective_recounts = last_per_key(
        recounts, DATE_BAR_GLASS_KEY, ["counted_at", "recount_id"]
    )
    stock = F.coalesce("recounted", "stock")
    return (
        join_as_of(usage, effective_recounts, BAR_GLASS_KEY, "sale_date")
        .join(read_stock_levels(spark, data_dir), BAR_GLASS_KEY, "left")
        .select(
            *DATE_BAR_GLASS_KEY,
            "glass_count",
            stock.alias("stock"),
            "counted_at",
            (F.col("glass_count") > stock).alias("over_stock"),
        )
    )
