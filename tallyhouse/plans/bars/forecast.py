"""Forecast glass demand by bar and glass type."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.plans.bars.usage import BAR_GLASS_KEY, read_glass_sales
from tallyhouse.scratch import checkpoint_with_metrics
from tallyhouse.sources.outputs import Outputs

log = logging.getLogger(__name__)

_DAYS_PER_WEEK = 7
# Sale count at which a bar's own weekly seasonality and the chain's are weighted equally.
_CHAIN_WEIGHT_IN_SALES = 500


def forecast_week(
    glass_sales: DataFrame, first_day: date, history_weeks: int
) -> DataFrame:
    """Forecast seven days from `first_day` for each bar and glass sold in the history window.

    The expected count is the glass's average weekly usage times the weekday's share of the bar's
    sales; for low-volume bars, that share is shrunk toward the chain-wide share. The forecast is
    the median of a Poisson distribution with that mean, which minimises the absolute error. Each
    row also includes ``actual_count`` and ``last_week_count`` for comparison.
    """
    history_days = history_weeks * _DAYS_PER_WEEK
    day_index = F.date_diff(
        "sale_date", F.lit(first_day - timedelta(days=history_days))
    )
    daily_counts = F.array(
        *(F.count_if(day_index == i) for i in range(history_days + _DAYS_PER_WEEK))
    )
    counts = F.col("counts")
    capped_counts = F.col("usual")
    weekday_counts = [
        sum(capped_counts[i] for i in range(weekday, history_days, _DAYS_PER_WEEK))
        for weekday in range(_DAYS_PER_WEEK)
    ]
    weekday_totals = F.array(*map(F.sum, weekday_counts))

    series, chain_totals = checkpoint_with_metrics(
        glass_sales.filter(day_index.between(0, history_days + _DAYS_PER_WEEK - 1))
        .groupBy(*BAR_GLASS_KEY)
        .agg(daily_counts.alias("counts"))
        .withColumn(
            "usual", evaluate_once(_cap_outliers(F.slice(counts, 1, history_days)))
        )
        .withColumn("sold", sum(weekday_counts))
        .filter(F.col("sold") > 0),
        weekdays=weekday_totals,
        sold=F.sum("sold"),
    )
    chain_shares = F.lit(
        [(sold or 0) / (chain_totals["sold"] or 1) for sold in chain_totals["weekdays"]]
    )
    bar_totals = series.groupBy("bar_id").agg(
        weekday_totals.alias("bar_weekdays"), F.sum("sold").alias("bar_sold")
    )

    days_ahead = F.col("ahead")
    weekday_share = (
        F.col("bar_weekdays")[days_ahead]
        + _CHAIN_WEIGHT_IN_SALES * chain_shares[days_ahead]
    ) / (F.col("bar_sold") + _CHAIN_WEIGHT_IN_SALES)
    return (
        series.join(bar_totals, "bar_id")
        .withColumn("ahead", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .select(
            *BAR_GLASS_KEY,
            F.date_add(F.lit(first_day), days_ahead).alias("forecast_date"),
            counts[days_ahead + history_days].alias("actual_count"),
            counts[days_ahead + (history_days - _DAYS_PER_WEEK)].alias(
                "last_week_count"
            ),
            _poisson_median(F.col("sold") / history_weeks * weekday_share).alias(
                "forecast_count"
            ),
        )
    )


def _cap_outliers(counts: Column) -> Column:
    """Cap daily counts at roughly twice the third-highest count.

    Spikes from one-off events or duplicate till uploads do not predict the following week.
    """
    upper_bound = 2 * F.sort_array(counts, asc=False)[2] + 2
    upper_bounds = F.array_repeat(upper_bound, F.size(counts))
    return F.zip_with(counts, upper_bounds, lambda count, bound: F.least(count, bound))


def _poisson_median(mean: Column) -> Column:
    return F.when(mean < 0.5, 0.0).otherwise(F.floor(mean + 1 / 3 - 0.02 / mean))


def forecast_glass_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 3, 13),
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast one week of daily usage per bar and glass to guide purchasing.

    Writes ``glass_forecast`` and ``glass_forecast_error``. The latter holds the mean absolute
    error of the model and of a seasonal naive baseline that repeats the previous week.
    """
    outputs = Outputs(spark, output_dir)
    forecast = forecast_week(
        read_glass_sales(spark, data_dir), first_day, history_weeks
    )
    forecast = outputs.replace_table("glass_forecast", forecast)
    errors = forecast.agg(
        F.avg(F.abs(F.col("forecast_count") - F.col("actual_count"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("last_week_count") - F.col("actual_count"))).alias(
            "baseline_error"
        ),
    )
    log.info(
        "Glass forecast: %s",
        outputs.replace_table("glass_forecast_error", errors).first(),
    )
    return forecast
