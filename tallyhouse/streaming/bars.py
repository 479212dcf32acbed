"""Streaming reports on the till feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import HOUR, epoch_micros, floor_time
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_aggregates
from tallyhouse.plans.bars.catalog import with_glass
from tallyhouse.plans.bars.increments import running_usage_table
from tallyhouse.plans.bars.loads import resolve_till_source
from tallyhouse.plans.bars.sales import get_valid_sales
from tallyhouse.plans.bars.stock import read_stock_levels
from tallyhouse.plans.bars.usage import (
    DATE_BAR_GLASS_KEY,
    join_usage_with_stock,
    daily_usage,
)
from tallyhouse.scratch import checkpoint, checkpoint_with_metrics
from tallyhouse.session import run_concurrently
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tallyhouse.sources.inputs import SCHEMAS, read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.counted_sales import CountedSalesStore
from tallyhouse.streaming.replay import replay

_SALE_KEY = ["bar_id", "source_row"]
_ARRIVAL_ORDER = ["received_at", "source_row"]
_BAR_HOUR_KEY = ["bar_id", "hour_start"]


class DailyUsageStream:
    """Maintains the ``running_usage`` table, deduplicating resent sales however late they arrive.

    With unbounded lateness, Spark's built-in deduplication state could never be evicted. The
    sales counted so far are persisted in a `CountedSalesStore` instead.
    """

    def __init__(self, outputs: Outputs, catalog: DataFrame, stock: DataFrame) -> None:
        self.catalog = catalog
        self.stock = stock
        self.usage = running_usage_table(outputs)
        self.counted = CountedSalesStore(outputs)

    def writer(self, till_rows: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads till rows into the tables."""
        return get_valid_sales(till_rows).writeStream.foreachBatch(self._process)

    def current(self) -> DataFrame:
        """Return usage as of the latest batch, joined with current stock levels."""
        usage = self.usage.read().filter("glass_count > 0")
        return join_usage_with_stock(usage, self.stock).select(
            *usage.columns, "max_stock", "over_stock"
        )

    def _process(self, sales: DataFrame, batch_id: int) -> None:
        sales_with_glass, previous_versions = run_concurrently(
            sales.sparkSession,
            lambda: with_glass(sales, self.catalog, "left"),
            lambda: self.counted.near(sales, before=batch_id),
        )
        entries = self.counted.append(
            batch_id, self._entries(sales_with_glass, previous_versions)
        )
        deltas = entries.dropna(subset=["glass_name"]).withColumnRenamed(
            "weight", "glass_count"
        )
        run_concurrently(
            sales.sparkSession,
            lambda: self.usage.merge(batch_id, deltas),
            lambda: self.counted.index_batch(batch_id),
        )

    @staticmethod
    def _entries(sales: DataFrame, previous_versions: DataFrame) -> DataFrame:
        """Emit weight 1 for a sale's new earliest version, and -1 to retract the one it replaces."""
        version = F.struct("received_at", "sale_date", "glass_name")
        earliest = (
            sales.unionByName(previous_versions, allowMissingColumns=True)
            .groupBy(*_SALE_KEY)
            .agg(
                F.min(version).alias("now"),
                F.min(F.when(F.col("weight") == 1, version)).alias("before"),
            )
        )
        new, old = F.col("now"), F.col("before")
        entries = F.array(
            new.withField("weight", F.lit(1)), old.withField("weight", F.lit(-1))
        )
        changed = earliest.filter(~new.eqNullSafe(old))
        return changed.select(*_SALE_KEY, F.inline(entries)).dropna(subset=["weight"])


class RunoutAlertStream:
    """Records in ``runout_alerts`` the first sale at which a glass's daily usage exceeds stock.

    Running daily counts are stored in ``running_usage``, and the sales in ``served``. Earlier
    sales are reread only if a batch has rows received no later than ones already processed. If
    such a row shows that stock was exceeded by an earlier sale, the alert is corrected.
    """

    def __init__(self, outputs: Outputs, catalog: DataFrame, stock: DataFrame) -> None:
        spark, path = outputs.spark, outputs.path
        sale_schema = """sale_date date, bar_id bigint, glass_name string, source_row bigint,
            sold_at timestamp_ntz, received_at timestamp_ntz"""
        self.catalog = catalog
        self.stock = checkpoint(stock)
        self.usage = running_usage_table(outputs)
        self.served = AppendTable(
            spark, path("served"), f"{sale_schema}, arrival bigint"
        )
        self.alerts = MergeTable(
            spark,
            path("runout_alerts"),
            f"{sale_schema}, stock bigint",
            lambda alerts: first_per_key(alerts, DATE_BAR_GLASS_KEY, _ARRIVAL_ORDER),
        )

    def writer(self, till_rows: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads till rows into the tables."""
        return get_valid_sales(till_rows).writeStream.foreachBatch(self._process)

    def current(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def _process(self, sales: DataFrame, batch_id: int) -> None:
        # Store the arrival time as an integer so Parquet filter pushdown can skip earlier batches.
        arrival = epoch_micros(F.col("received_at"))
        self.served.append(
            batch_id, with_glass(sales, self.catalog).withColumn("arrival", arrival)
        )
        batch_sales = self.served.read_batches([batch_id])
        (min_arrival, min_date), _ = run_concurrently(
            sales.sparkSession,
            batch_sales.agg(F.min("arrival"), F.min("sale_date")).first,
            lambda: self.usage.merge(batch_id, daily_usage(batch_sales)),
        )
        is_recent = F.col("sale_date") >= min_date
        recent_sales = self.served.read().filter(F.col("arrival") >= min_arrival)
        existing_alerts = self.alerts.read(before=batch_id).filter(is_recent)
        alerts = self._alerts(recent_sales, self.usage.read().filter(is_recent))
        self.alerts.merge(
            batch_id,
            alerts.join(
                existing_alerts, [*DATE_BAR_GLASS_KEY, *_ARRIVAL_ORDER], "left_anti"
            ),
        )

    def _alerts(self, recent_sales: DataFrame, usage: DataFrame) -> DataFrame:
        """Find the first sale to exceed stock, ranking only groups that `recent_sales` push over it."""
        added_usage = daily_usage(recent_sales).withColumnRenamed(
            "glass_count", "added"
        )
        remaining_stock = F.col("max_stock") - (F.col("glass_count") - F.col("added"))
        runout_groups = (
            join_usage_with_stock(
                added_usage.join(usage, DATE_BAR_GLASS_KEY), self.stock, "added"
            )
            .filter(F.col("over_stock") & (remaining_stock >= 0))
            .select(
                *DATE_BAR_GLASS_KEY,
                F.col("max_stock").alias("stock"),
                remaining_stock.alias("left"),
            )
        )
        candidates = (
            lookup_join(recent_sales, runout_groups, DATE_BAR_GLASS_KEY)
            .groupBy(*runout_groups.columns, *_ARRIVAL_ORDER, "sold_at")
            .agg(F.count("*").alias("copies"))
        )
        running_count = F.col("served")
        return with_running_aggregates(
            candidates, DATE_BAR_GLASS_KEY, _ARRIVAL_ORDER, served=F.col("copies")
        ).filter(
            F.col("left").between(running_count - F.col("copies"), running_count - 1)
        )


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    count_columns = ("sale_count", "drink_count")
    return hours.groupBy(*_BAR_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


class HourlySalesStream:
    """Maintains the ``hourly_sales`` table and routes late sales to ``late_sales``.

    Lateness is the delay between a sale's ``sold_at`` and ``received_at``. A watermark is not
    used because one till with a fast clock would advance it for all bars. The ``hourly_drinks``
    table stores the distinct drinks seen in each hour.
    """

    def __init__(self, outputs: Outputs, max_delay_hours: int = 72) -> None:
        spark, path = outputs.spark, outputs.path
        self.max_delay_hours = max_delay_hours
        self.hours = MergeTable(
            spark,
            path("hourly_sales"),
            "bar_id bigint, hour_start timestamp_ntz, sale_count bigint, drink_count bigint",
            _sum_hourly_counts,
        )
        self.drinks = AppendTable(
            spark,
            path("hourly_drinks"),
            "bar_id bigint, hour_start timestamp_ntz, sale_date date, drink string",
        )
        self.late = AppendTable(
            spark,
            path("late_sales"),
            """bar_id bigint, source_row bigint, sold_at timestamp_ntz, drink string, price double,
            received_at timestamp_ntz""",
        )

    def writer(self, till_rows: DataFrame) -> DataStreamWriter:
        """Build the stream writer that loads till rows into the tables."""
        delay = F.col("received_at") - F.col("sold_at")
        flagged_sales = get_valid_sales(till_rows).withColumns(
            {
                "hour_start": floor_time(F.col("sold_at"), HOUR),
                "is_late": delay
                > F.make_dt_interval(F.lit(0), F.lit(self.max_delay_hours)),
            }
        )
        return flagged_sales.writeStream.foreachBatch(self._process)

    def current(self) -> DataFrame:
        """Return the hourly counts as of the latest batch."""
        return self.hours.read()

    def _process(self, sales: DataFrame, batch_id: int) -> None:
        run_concurrently(
            sales.sparkSession,
            lambda: self.late.append(batch_id, sales.filter("is_late")),
            lambda: self._count(batch_id, sales.filter(~F.col("is_late"))),
        )

    def _count(self, batch_id: int, sales: DataFrame) -> None:
        key = [*_BAR_HOUR_KEY, "sale_date", "drink"]
        sale_counts = sales.groupBy(*key).count()
        sale_counts, metrics = checkpoint_with_metrics(
            sale_counts, first_date=F.min("sale_date")
        )
        # Late sales are already excluded, so this filter skips all but the table's latest files.
        seen_drinks = self.drinks.read(before=batch_id).filter(
            F.col("sale_date") >= metrics["first_date"]
        )
        self.drinks.append(batch_id, sale_counts.join(seen_drinks, key, "left_anti"))

        sale_deltas = sale_counts.withColumnRenamed("count", "sale_count")
        drink_deltas = self.drinks.read_batches([batch_id]).withColumn(
            "drink_count", F.lit(1)
        )
        deltas = sale_deltas.unionByName(drink_deltas, allowMissingColumns=True)
        self.hours.merge(batch_id, deltas)


def _replay_till_rows(
    data_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    outputs: Outputs,
) -> None:
    replay(
        resolve_till_source(outputs.spark, data_dir),
        SCHEMAS["till_rows"],
        "received_at",
        build_writer,
        outputs,
    )


def stream_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the till rows into the daily usage report, deduplicating resent rows.

    Maintains and returns the ``running_usage`` table.
    """
    outputs = Outputs(spark, output_dir)
    catalog = read_input(spark, data_dir, "drink_catalog")
    job = DailyUsageStream(outputs, catalog, read_stock_levels(spark, data_dir))
    _replay_till_rows(data_dir, job.writer, outputs)
    return job.current()


def stream_runout_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the till rows, raising one alert when a glass's daily usage exceeds its stock.

    Maintains and returns the ``runout_alerts`` table. Each alert describes the first sale to
    exceed stock.
    """
    outputs = Outputs(spark, output_dir)
    catalog = read_input(spark, data_dir, "drink_catalog")
    job = RunoutAlertStream(outputs, catalog, read_stock_levels(spark, data_dir))
    _replay_till_rows(data_dir, job.writer, outputs)
    return job.current()


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the till rows into hourly counts per bar, excluding those over three days late.

    Maintains and returns the ``hourly_sales`` table. Late sales are written to ``late_sales``.
    """
    outputs = Outputs(spark, output_dir)
    job = HourlySalesStream(outputs)
    _replay_till_rows(data_dir, job.writer, outputs)
    return job.current()
