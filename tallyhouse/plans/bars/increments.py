"""Incrementally update sales and the usage report, processing only new rows."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import week_start
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.plans.bars.catalog import with_glass
from tallyhouse.plans.bars.loads import resolve_till_source
from tallyhouse.plans.bars.sales import validate_till_rows, get_valid_sales
from tallyhouse.plans.bars.stock import read_stock_levels
from tallyhouse.plans.bars.usage import DATE_BAR_GLASS_KEY, join_usage_with_stock
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import INITIAL_BATCH, IngestionLog
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tallyhouse.sources.inputs import SCHEMAS, InputSource, read_input
from tallyhouse.sources.outputs import Outputs

_WEEK_OF_REFRESH = date(2023, 3, 13)


def _get_latest_sales(sales: DataFrame) -> DataFrame:
    key_cols = ["bar_id", "source_row"]
    return last_per_key(
        sales, key_cols, ["received_at"], first_batch=F.min("first_batch")
    )


def _with_weekly_batch(till_rows: DataFrame) -> DataFrame:
    week = week_start(F.col("received_at"))
    weeks_since_year_one = F.coalesce(
        F.date_diff(week, F.lit("0001-01-01")) / 7, F.lit(0)
    )
    return validate_till_rows(till_rows).withColumns(
        {"batch": week, "batch_no": weeks_since_year_one}
    )


class SalesStore:
    """A drink dimension with stable ids and a sales table that upserts resent rows as corrections.

    A batch contains the rows ingested by one run for one arrival week. Each batch writes only its
    own rows, so a resent sale does not rewrite other sales.
    """

    def __init__(self, outputs: Outputs) -> None:
        spark, path = outputs.spark, outputs.path
        self.intake = IngestionLog(outputs)
        self.drinks = AppendTable(
            spark, path("drinks"), "drink_id bigint, drink string"
        )
        self.sales = MergeTable(
            spark,
            path("current_sales"),
            """bar_id bigint, source_row bigint, sold_at timestamp_ntz, drink_id bigint,
            price double, first_batch date, last_batch date, received_at timestamp_ntz""",
            _get_latest_sales,
        )
        self.quarantine = AppendTable(
            spark, path("quarantined_batches"), f"{SCHEMAS['till_rows']}, reason string"
        )
        self.loaded = AppendTable(
            spark, path("loaded_batches"), "batch date, row_count bigint"
        )

    def catch_up(self, till_rows: InputSource) -> None:
        """Load unprocessed rows in weekly batches.

        An interrupted batch is retried on the next run, skipping tables that already committed it.
        """
        self.intake.receive(till_rows, _with_weekly_batch)
        self._add_drinks()
        for batch_id, rows in self.intake.batches(
            self.sales, self.quarantine, self.loaded
        ):
            row_counts = rows.groupBy("batch").agg(F.count("*").alias("row_count"))
            run_concurrently(
                rows.sparkSession,
                partial(self._merge_sales, batch_id, rows.filter("reason IS NULL")),
                partial(
                    self.quarantine.append, batch_id, rows.filter("reason IS NOT NULL")
                ),
                partial(self.loaded.append, batch_id, row_counts),
            )

    def _add_drinks(self) -> None:
        """Assign ids to new drinks in all pending batches, ordered by first week seen, then name."""
        pending_batches = self.intake.staged(
            after=self.drinks.last_batch() or INITIAL_BATCH
        )
        if not pending_batches:
            return
        rows = self.intake.spark.read.parquet(
            *pending_batches.values(), recursiveFileLookup=True
        )
        sales = rows.filter("reason IS NULL")
        first_seen = sales.groupBy("drink").agg(F.min("batch").alias("batch"))
        existing_ids = self.drinks.read()
        new_drinks = first_seen.join(existing_ids, "drink", "left_anti")
        new_ids = with_global_row_number(
            new_drinks, ["batch", "drink"], "drink_id", start=existing_ids.count()
        )
        self.drinks.append(max(pending_batches), new_ids)

    def _merge_sales(self, batch_id: int, sales: DataFrame) -> None:
        facts = lookup_join(sales, self.drinks.read(), ["drink"])
        batch_cols = {"first_batch": F.col("batch"), "last_batch": F.col("batch")}
        self.sales.merge(batch_id, facts.withColumns(batch_cols))


def incremental_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new till rows in weekly batches, keeping drink ids stable and applying corrections.

    Maintains ``drinks``, ``current_sales``, ``quarantined_batches`` and ``loaded_batches``.
    Returns the latest version of each sale with the first and last week it was received.
    """
    store = SalesStore(Outputs(spark, output_dir))
    store.catch_up(resolve_till_source(spark, data_dir))
    return store.sales.read().drop("received_at")


def _sum_glass_counts(counts: DataFrame) -> DataFrame:
    key_cols = counts.drop("glass_count").columns
    return counts.groupBy(*key_cols).agg(F.sum("glass_count").alias("glass_count"))


def running_usage_table(outputs: Outputs, *extra_key_fields: str) -> MergeTable:
    """Return the table of running totals for the usage report, which each batch is merged into.

    Stock is not stored here: `join_usage_with_stock` joins the current levels at read time.
    """
    fields = [
        "sale_date date, bar_id bigint, glass_name string, glass_count bigint",
        *extra_key_fields,
    ]
    return MergeTable(
        outputs.spark,
        outputs.path("running_usage"),
        ", ".join(fields),
        _sum_glass_counts,
    )


def refresh_daily_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = _WEEK_OF_REFRESH,
) -> DataFrame:
    """Update the stored usage report with new and late-arriving sales, and return the changes.

    Unprocessed rows received before `since` are merged into ``running_usage`` first, followed by
    the rest. Returns the report rows inserted or updated by sales received on or after `since`,
    joined with current stock. A sufficiently early `since` returns the full report.
    """
    outputs = Outputs(spark, output_dir)
    ingestion_log = IngestionLog(outputs)
    usage_table = running_usage_table(outputs, "received_on date")
    catalog = read_input(spark, data_dir, "drink_catalog")
    is_recent = F.coalesce(F.col("received_on") >= since, F.lit(True))

    def count_drinks(till_rows: DataFrame) -> DataFrame:
        received_on = F.col("received_at").cast("date").alias("received_on")
        grouped_sales = get_valid_sales(till_rows).groupBy(
            "sale_date", "bar_id", "drink", received_on
        )
        return grouped_sales.agg(F.count("*").alias("glass_count")).withColumn(
            "batch_no", is_recent
        )

    ingestion_log.receive(resolve_till_source(spark, data_dir), count_drinks)
    for batch_id, drink_counts in ingestion_log.batches(usage_table):
        usage_table.merge(batch_id, with_glass(drink_counts, catalog))

    glass_count = F.col("glass_count")
    grouped_usage = usage_table.read().groupBy(*DATE_BAR_GLASS_KEY)
    changed_usage = grouped_usage.agg(
        F.sum(F.when(is_recent, 0).otherwise(glass_count)).alias("previous_count"),
        F.sum(glass_count).alias("glass_count"),
    ).filter("glass_count > previous_count")
    report = join_usage_with_stock(
        changed_usage, read_stock_levels(spark, data_dir), "previous_count"
    )
    return report.select(*changed_usage.columns, "max_stock", "over_stock")
