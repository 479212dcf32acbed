"""Sales: till rows with a drink name and a parseable timestamp. Duplicate rows are retained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import first_matching_reason, evaluate_once
from tallyhouse.functions.times import parse_timestamp, week_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import assign_surrogate_keys, with_running_aggregates
from tallyhouse.plans.bars.loads import read_till_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import LAYOUTS
from tallyhouse.sources.outputs import Outputs

SALE_TIME_PATTERNS = tuple(layout.time_pattern for layout in LAYOUTS.values())

# Approximate minimum share of weekly sales for a best seller. Tracking this many drinks in the
# sketch keeps the estimation error below 0.0002 of weekly sales.
BEST_SELLER_SHARE = 0.0045
_SKETCH_MAX_DRINKS = 20_000


def validate_till_rows(till_rows: DataFrame) -> DataFrame:
    """Add the parsed ``sold_at`` and a rejection ``reason``, which is null for valid rows."""
    reason = first_matching_reason(
        no_drink=F.col("drink").isNull(), bad_time=F.col("sold_at").isNull()
    )
    sold_at = evaluate_once(parse_timestamp("sale_time", SALE_TIME_PATTERNS))
    return till_rows.withColumn("sold_at", sold_at).withColumn("reason", reason)


def get_valid_sales(till_rows: DataFrame) -> DataFrame:
    """Return the valid till rows, with ``sold_at`` and ``sale_date`` in the bar's local time."""
    sales = (
        validate_till_rows(till_rows)
        .filter(F.col("reason").isNull())
        .drop("sale_time", "reason")
    )
    return sales.withColumn("sale_date", F.col("sold_at").cast("date"))


def quarantine_till_rows(till_rows: DataFrame, outputs: Outputs) -> None:
    """Write invalid till rows to ``quarantined_till_rows``, preserving their raw values."""
    rejected = validate_till_rows(till_rows).filter(F.col("reason").isNotNull())
    outputs.set_aside("quarantined_till_rows", rejected.drop("sold_at"))


def assign_drink_ids(sales: DataFrame) -> DataFrame:
    """Assign zero-based surrogate keys by drink name. Case and whitespace are significant."""
    return assign_surrogate_keys(sales, "drink", "drink_id")


def sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table: one row per sale, with a parsed timestamp and a drink id.

    Writes valid rows to ``sales`` and invalid rows to ``quarantined_till_rows``.
    """
    outputs = Outputs(spark, output_dir)
    till_rows = read_till_rows(spark, data_dir, outputs)

    def write_sales() -> DataFrame:
        sales = get_valid_sales(till_rows)
        facts = lookup_join(sales, assign_drink_ids(sales), ["drink"])
        return outputs.replace_table(
            "sales", facts["bar_id", "source_row", "sold_at", "drink_id"]
        )

    sales_table, _ = run_concurrently(
        spark, write_sales, lambda: quarantine_till_rows(till_rows, outputs)
    )
    return sales_table


def drink_counts_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each bar's drinks by till row count and compute each drink's share of the total."""
    counts = (
        read_till_rows(spark, data_dir)
        .filter(F.col("drink").isNotNull())
        .groupBy("bar_id", "drink")
        .agg(F.count("*").alias("row_count"))
    )
    order_by = [F.desc("row_count"), "drink"]
    ranked = with_running_aggregates(
        counts, ["bar_id"], order_by, position=F.lit(1), rows=F.col("row_count")
    )
    share = (F.col("row_count") / F.col("rows_total")).alias("share")
    return ranked.select("bar_id", "drink", "row_count", "position", share)


def approx_frequent_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's best-selling drinks across all bars, ignoring case.

    Includes every drink with at least 0.5% of weekly sales and none below 0.4%. Each task emits
    one frequent-items sketch per week, so the shuffle does not grow with the number of drinks.
    """
    k = F.lit(int(1 / BEST_SELLER_SHARE) + 1)
    top_drinks = F.call_function(
        "approx_top_k", F.lower("drink"), k, F.lit(_SKETCH_MAX_DRINKS)
    )
    return (
        get_valid_sales(read_till_rows(spark, data_dir))
        .groupBy(week_start(F.col("sale_date")).alias("week_start"))
        .agg(F.count("*").alias("week_sales"), top_drinks.alias("top"))
        .select(
            "week_start",
            "week_sales",
            F.inline("top").alias("drink", "estimated_count"),
        )
        .filter(F.col("estimated_count") >= BEST_SELLER_SHARE * F.col("week_sales"))
        .select("week_start", "drink", "week_sales", "estimated_count")
    )
